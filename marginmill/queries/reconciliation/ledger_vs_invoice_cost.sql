-- uses: cost_table, latest_invoice_cost, weighted_invoice_cost
SELECT item_code, c.unit_cost AS reported_cost, cost_source, l.unit_cost AS latest_cost, w.unit_cost AS weighted_cost,
       latest_cost::DOUBLE / nullif(reported_cost, 0)::DOUBLE AS latest_ratio,
       weighted_cost::DOUBLE / nullif(reported_cost, 0)::DOUBLE AS weighted_ratio
FROM (FROM cost_table WHERE currency = 'IDR') c
FULL JOIN latest_invoice_cost l USING (item_code)
LEFT JOIN weighted_invoice_cost w USING (item_code)
