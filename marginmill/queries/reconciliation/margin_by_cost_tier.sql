-- uses: priced_lines
SELECT *, sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY report_month, currency), 0)::DOUBLE AS sales_share
FROM (
    SELECT report_month, currency, coalesce(cost_source, 'none') AS cost_source,
           count(*) AS line_count, count(DISTINCT item_code) AS item_count,
           coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
           coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin
    FROM priced_lines
    GROUP BY ALL
)
