-- Every line under its own month's ledger, or an override where that ledger has no cost for the code.
-- uses: currency_lines, ledger_costs, override_costs
SELECT *, CASE WHEN unit_cost IS NOT NULL THEN sales END AS costed_sales, sales - unit_cost * qty AS margin
FROM (
    SELECT d.*, coalesce(l.unit_cost, o.unit_cost) AS unit_cost, coalesce(l.cost_source, o.cost_source) AS cost_source
    FROM currency_lines d
    LEFT JOIN ledger_costs l
        ON l.snapshot_month = d.report_month AND l.currency = d.currency AND l.item_code = d.item_code
    LEFT JOIN (SELECT DISTINCT snapshot_month, currency, trimmed_code FROM ledger_costs) padded
        ON padded.snapshot_month = d.report_month AND padded.currency = d.currency AND padded.trimmed_code = d.item_code
    LEFT JOIN override_costs o
        ON o.currency = d.currency AND o.item_code = if(padded.trimmed_code IS NULL, d.item_code, NULL)
)
