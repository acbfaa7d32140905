-- uses: dated_deliveries, priced_ledger_rows, override_costs
WITH snapshot_costs AS (
    SELECT snapshot_month, trimmed_code AS item_code, arg_max(unit_cost, source_row) AS unit_cost
    FROM priced_ledger_rows
    WHERE currency = 'IDR' AND snapshot_month IS NOT NULL AND unit_cost > 0
    GROUP BY ALL
), sold AS (
    SELECT report_month, trimmed_code AS item_code, count(*) AS line_count,
           coalesce(sum(qty), 0)::DECIMAL(25,3) AS qty, coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS sales_idr
    FROM dated_deliveries
    WHERE trimmed_code IS NOT NULL
    GROUP BY ALL
)
SELECT sold.*,
       CASE WHEN ledger.unit_cost IS NOT NULL THEN 'closed_by_ledger'
            WHEN manual.unit_cost IS NOT NULL THEN 'closed_by_override' ELSE 'open' END AS status,
       ledger.snapshot_month AS fixed_month, coalesce(ledger.unit_cost, manual.unit_cost) AS unit_cost
FROM sold
ASOF LEFT JOIN snapshot_costs ledger ON sold.item_code = ledger.item_code AND report_month <= snapshot_month
LEFT JOIN override_costs manual ON sold.item_code = manual.item_code AND manual.currency = 'IDR'
WHERE ledger.snapshot_month IS DISTINCT FROM report_month
