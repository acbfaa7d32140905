-- uses: monthly_priced_lines, cost_table
SELECT report_month, currency,
       count(*) FILTER (has_both) AS both_lines,
       count(current_cost) - both_lines AS current_only_lines,
       count(unit_cost) - both_lines AS snapshot_only_lines,
       coalesce(sum(sales) FILTER (has_both), 0)::DECIMAL(34,4) AS compared_sales,
       coalesce(sum(sales - current_cost * qty) FILTER (has_both), 0)::DECIMAL(38,9) AS current_margin,
       coalesce(sum(margin) FILTER (has_both), 0)::DECIMAL(38,9) AS snapshot_margin,
       current_margin - snapshot_margin AS distortion,
       distortion::DOUBLE / nullif(compared_sales, 0)::DOUBLE AS distortion_rate
FROM (
    SELECT l.*, c.unit_cost AS current_cost, c.unit_cost IS NOT NULL AND l.unit_cost IS NOT NULL AS has_both
    FROM monthly_priced_lines l LEFT JOIN cost_table c USING (currency, item_code)
)
GROUP BY report_month, currency
