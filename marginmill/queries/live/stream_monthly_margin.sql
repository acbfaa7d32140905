-- uses: priced_lines
SELECT report_month, currency, brand, count(*) AS line_count, max(posted_ts) AS last_posted_ts,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(sum(costed_sales), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS coverage
FROM priced_lines
GROUP BY report_month, currency, brand
