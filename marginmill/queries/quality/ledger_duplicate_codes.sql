-- uses: priced_ledger_rows
SELECT currency, trimmed_code AS item_code, count(*) AS row_count, count(DISTINCT l.item_code) AS spelling_count,
       count(*) FILTER (unit_cost > 0) AS costed_rows,
       min(unit_cost) FILTER (unit_cost > 0) AS min_cost,
       max(unit_cost) FILTER (unit_cost > 0) AS max_cost,
       first(unit_cost ORDER BY source_row DESC) FILTER (unit_cost > 0) AS last_cost,
       coalesce(min_cost < max_cost, false) AS conflicting
FROM priced_ledger_rows l
WHERE snapshot_month IS NULL AND trimmed_code IS NOT NULL
GROUP BY currency, trimmed_code
HAVING count(*) > 1
