-- uses: dated_deliveries, cost_table, latest_invoice_cost, weighted_invoice_cost
SELECT cost_basis, coalesce(strftime(report_month, '%Y-%m'), 'TOTAL') AS month_label,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(sum(costed_sales), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS coverage,
       count(*) FILTER (sales != 0 AND sign(2 * margin - sales) = sign(sales)) AS outlier_lines
FROM (
    SELECT cost_basis, report_month, amount_idr AS sales, amount_idr - unit_cost * qty AS margin,
           CASE WHEN unit_cost IS NOT NULL THEN amount_idr END AS costed_sales
    FROM (SELECT *, unnest(['ledger', 'latest_invoice', 'weighted_invoice']) AS cost_basis FROM dated_deliveries)
    LEFT JOIN (
        SELECT 'ledger' AS cost_basis, item_code, unit_cost FROM cost_table WHERE currency = 'IDR'
        UNION ALL SELECT 'latest_invoice', item_code, unit_cost FROM latest_invoice_cost
        UNION ALL SELECT 'weighted_invoice', item_code, unit_cost FROM weighted_invoice_cost
    ) USING (cost_basis, item_code)
)
GROUP BY cost_basis, ROLLUP (report_month)
