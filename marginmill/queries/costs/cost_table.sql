-- uses: ledger_costs, override_costs
SELECT currency, item_code, unit_cost, cost_source FROM ledger_costs WHERE snapshot_month IS NULL
UNION ALL
SELECT * FROM override_costs o
WHERE NOT EXISTS (
    FROM ledger_costs l WHERE l.snapshot_month IS NULL AND l.currency = o.currency AND l.trimmed_code = o.item_code
)
