-- Every line under the current costs.
-- uses: currency_lines, cost_table
SELECT *, (unit_cost * qty)::DECIMAL(38,9) AS cost_amount,
       CASE WHEN unit_cost IS NOT NULL THEN sales END AS costed_sales,
       (sales - unit_cost * qty)::DECIMAL(38,9) AS margin,
       margin::DOUBLE / nullif(sales, 0)::DOUBLE AS margin_rate,
       coalesce(sales != 0 AND sign(2 * margin - sales) = sign(sales), false) AS above_half
FROM currency_lines LEFT JOIN cost_table USING (currency, item_code)
