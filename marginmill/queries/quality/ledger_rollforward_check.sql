-- uses: ledger_cells
WITH first_rows AS (
    SELECT * FROM ledger_cells
    QUALIFY row_number() OVER (PARTITION BY snapshot_month, currency, item_code ORDER BY source_row) = 1
)
SELECT later.snapshot_month, later.currency, later.item_code,
       earlier.end_qty AS previous_end_qty, later.begin_qty,
       (later.begin_qty - earlier.end_qty)::DECIMAL(25,3) AS qty_break,
       earlier.end_amount AS previous_end_amount, later.begin_amount,
       (later.begin_amount - earlier.end_amount)::DECIMAL(34,4) AS amount_break
FROM first_rows later
JOIN first_rows earlier
    ON earlier.currency = later.currency AND earlier.item_code = later.item_code
    AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month
WHERE qty_break != 0 OR amount_break != 0
