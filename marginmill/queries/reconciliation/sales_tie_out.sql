-- uses: currency_lines, monthly_margin_report
SELECT report_month, currency, summary_name, source_sales, coalesce(sales, 0) AS reported_sales,
       (source_sales - reported_sales)::DECIMAL(34,4) AS difference, dropped_lines, difference = 0 AS ties_out
FROM (
    SELECT report_month, currency, coalesce(sum(sales), 0)::DECIMAL(34,4) AS source_sales,
           unnest(['customer', 'product', 'item', 'brand']) AS summary_name,
           count(*) - unnest([count(buyer), count(type3 || type2), count(description), count(*)]) AS dropped_lines
    FROM currency_lines
    GROUP BY report_month, currency
)
LEFT JOIN (FROM monthly_margin_report WHERE is_total) USING (report_month, currency, summary_name)
