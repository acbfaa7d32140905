-- uses: priced_ledger_rows
SELECT currency, source_row, item_code, unit_cost, cost_source
FROM priced_ledger_rows
WHERE snapshot_month IS NULL
