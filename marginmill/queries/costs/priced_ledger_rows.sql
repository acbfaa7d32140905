-- Every ledger row with the cost of its first tier that applies. Quotients are rounded in whole millionths.
-- uses: ledger_cells
SELECT snapshot_month, currency, source_row, item_code, trimmed_code, description,
       coalesce(unit, quotients[1], quotients[2], quotients[3], quotients[4]) AS unit_cost,
       CASE WHEN unit IS NOT NULL THEN 'unit'
            WHEN quotients[1] IS NOT NULL THEN 'ending'
            WHEN quotients[2] IS NOT NULL THEN 'beginning'
            WHEN quotients[3] IS NOT NULL THEN 'receipt'
            WHEN quotients[4] IS NOT NULL THEN 'landed' END AS cost_source
FROM (
    SELECT *, CASE WHEN unit_cell > 0 THEN unit_cell END AS unit,
           list_transform(
               list_zip([end_amount, begin_amount, receipt_amount, landed_amount],
                        [end_qty, begin_qty, receipt_qty, receipt_qty]::DECIMAL(24,3)[]),
               lambda tier: CASE WHEN tier[1] > 0 AND tier[2] > 0 THEN
                   (try_cast(((tier[1] * 2000000000)::HUGEINT + (tier[2] * 1000)::HUGEINT)
                             // (tier[2] * 2000)::HUGEINT AS DECIMAL(20,0)) * 0.000001)::DECIMAL(20,6) END
           ) AS quotients
    FROM ledger_cells
)
