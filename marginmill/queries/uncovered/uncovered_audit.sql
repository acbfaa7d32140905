-- uses: dated_deliveries, uncovered_lines
SELECT coalesce(strftime(report_month, '%Y-%m'), 'TOTAL') AS month_label,
       coalesce(sum(amount_idr) FILTER (NOT uncovered), 0)::DECIMAL(34,4) AS sales_idr,
       coalesce(sum(amount_idr) FILTER (uncovered), 0)::DECIMAL(34,4) AS uncovered_idr,
       count(*) FILTER (uncovered) AS uncovered_lines,
       (1 - uncovered_idr::DOUBLE / nullif(sales_idr, 0)::DOUBLE) * 100 AS coverage_pct,
       row_number() OVER (ORDER BY report_month NULLS LAST) AS row_pos
FROM (
    SELECT report_month, amount_idr, false AS uncovered FROM dated_deliveries
    UNION ALL
    SELECT report_month, amount_idr, true FROM uncovered_lines
)
GROUP BY ROLLUP (report_month)
