-- Rows of the current ledger (no snapshot_month) and of the snapshots, with their cells read as numbers.
SELECT snapshot_month, currency, source_row, item_code, description,
       regexp_replace(item_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_code,
       try_cast(cells[1] AS DECIMAL(15,3)) AS begin_qty,
       try_cast(cells[2] AS DECIMAL(24,4)) AS begin_amount,
       try_cast(cells[3] AS DECIMAL(15,3)) AS receipt_qty,
       try_cast(cells[4] AS DECIMAL(24,4)) AS receipt_amount,
       try_cast(cells[5] AS DECIMAL(24,4)) AS landed_amount,
       try_cast(cells[6] AS DECIMAL(20,6)) AS unit_cell,
       try_cast(cells[7] AS DECIMAL(15,3)) AS end_qty,
       try_cast(cells[8] AS DECIMAL(24,4)) AS end_amount
FROM (
    SELECT *, list_transform(
        [begin_qty, begin_amount, receipt_qty, receipt_amount, landed_amount, unit_cost, end_qty, end_amount],
        lambda cell: regexp_extract(cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
    ) AS cells
    FROM (FROM inventory_ledger UNION ALL BY NAME FROM ledger_snapshots)
)
