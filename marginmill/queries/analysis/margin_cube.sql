-- uses: priced_lines
SELECT currency, grouping(report_month, brand, type3, buyer)::INT AS rolled_up, report_month, brand, type3, buyer,
       count(*) AS line_count,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate
FROM priced_lines
GROUP BY currency, CUBE (report_month, brand, type3, buyer)
