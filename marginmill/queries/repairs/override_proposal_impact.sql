-- uses: priced_lines, override_proposals
SELECT cost_basis, coalesce(strftime(report_month, '%Y-%m'), 'TOTAL') AS month_label,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(sum(costed_sales), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS coverage,
       count(*) FILTER (sales != 0 AND sign(2 * margin - sales) = sign(sales)) AS outlier_lines
FROM (
    SELECT *, sales - cost * qty AS margin, CASE WHEN cost IS NOT NULL THEN sales END AS costed_sales
    FROM (
        SELECT report_month, sales, qty, unnest(['current', 'with_proposals']) AS cost_basis,
               unnest([unit_cost, coalesce(unit_cost, price_idr)]) AS cost
        FROM priced_lines LEFT JOIN override_proposals USING (item_code)
        WHERE currency = 'IDR'
    )
)
GROUP BY cost_basis, ROLLUP (report_month)
