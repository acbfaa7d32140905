-- uses: priced_lines
SELECT report_month, currency, buyer,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       (sum(coalesce(sales, 0)) FILTER (posted_ts < '2026-06-01'))::DECIMAL(34,4) AS sales_before,
       sum(coalesce(margin, 0)) FILTER (posted_ts < '2026-06-01') AS margin_before,
       count(*) FILTER (posted_ts >= '2026-06-01') AS added_lines,
       CASE added_lines WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM priced_lines
WHERE buyer IS NOT NULL
GROUP BY report_month, currency, buyer
