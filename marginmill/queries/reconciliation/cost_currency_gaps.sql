-- uses: cost_table, dated_deliveries
SELECT item_code, cost_idr, cost_usd,
       CASE WHEN cost_idr IS NULL THEN 'usd_only' WHEN cost_usd IS NULL THEN 'idr_only' ELSE 'both' END AS status,
       cost_idr::DOUBLE / nullif(cost_usd, 0)::DOUBLE AS item_rate,
       count(delivery_ts) AS line_count,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS sales_idr
FROM (SELECT item_code, unit_cost AS cost_idr FROM cost_table WHERE currency = 'IDR')
FULL JOIN (SELECT item_code, unit_cost AS cost_usd FROM cost_table WHERE currency = 'USD') USING (item_code)
LEFT JOIN dated_deliveries USING (item_code)
GROUP BY item_code, cost_idr, cost_usd
