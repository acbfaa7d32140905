-- uses: monthly_priced_lines
SELECT report_month, currency, item_code, count(*) AS line_count, unit_cost, cost_source,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin
FROM monthly_priced_lines
WHERE item_code IS NOT NULL
GROUP BY ALL
