-- uses: priced_lines
SELECT report_month, currency, count(l.margin_rate) AS rated_lines, count(*) FILTER (above_half) AS outlier_lines,
       coalesce(sum(sales) FILTER (above_half), 0)::DECIMAL(34,4) AS outlier_sales,
       coalesce(sum(margin) FILTER (above_half), 0)::DECIMAL(38,9) AS outlier_margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(sum(margin) FILTER (NOT above_half), 0)::DOUBLE
           / nullif(sum(costed_sales) FILTER (NOT above_half), 0)::DOUBLE AS margin_rate_without
FROM priced_lines l
GROUP BY report_month, currency
