-- uses: priced_lines, cost_table, ledger_cells
WITH costed AS (
    SELECT currency, regexp_replace(item_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code FROM cost_table
), listed AS (
    SELECT currency, trimmed_code AS code FROM ledger_cells WHERE snapshot_month IS NULL
)
SELECT report_month, currency, reason, count(*) AS line_count, count(DISTINCT trimmed_code) AS code_count,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales
FROM (
    SELECT *, CASE
        WHEN item_code IS NULL THEN 'no_code'
        WHEN EXISTS (FROM costed WHERE code = p.trimmed_code AND currency = p.currency) THEN 'padding'
        WHEN EXISTS (FROM costed WHERE code = p.trimmed_code) THEN 'other_currency_only'
        WHEN EXISTS (FROM listed WHERE code = p.trimmed_code AND currency = p.currency) THEN 'ledger_without_cost'
        ELSE 'not_in_ledger' END AS reason
    FROM priced_lines p
    WHERE unit_cost IS NULL
)
GROUP BY report_month, currency, reason
