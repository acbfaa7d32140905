-- The last costed row of each code in the current ledger (no snapshot_month) and in each snapshot.
-- uses: priced_ledger_rows
SELECT * FROM priced_ledger_rows
WHERE item_code IS NOT NULL AND unit_cost > 0
QUALIFY row_number() OVER (PARTITION BY snapshot_month, currency, item_code ORDER BY source_row DESC) = 1
