-- uses: priced_lines
SELECT report_month, currency, grouping(brand) = 1 AS is_total, coalesce(brand, 'TOTAL') AS brand,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       if(report_month = '2026-06-01', 2, 1) AS run_no
FROM priced_lines
WHERE posted_ts < '2026-07-01' OR report_month = '2026-06-01'
GROUP BY report_month, currency, ROLLUP (brand)
