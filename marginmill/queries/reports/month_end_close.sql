-- uses: monthly_priced_lines
SELECT report_month, currency, count(*) AS line_count, count(unit_cost) AS costed_lines,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(coalesce(sum(costed_sales), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE, 1) AS coverage,
       if(report_month < '2026-01-01', 1, 2) AS run_no
FROM monthly_priced_lines
GROUP BY report_month, currency
