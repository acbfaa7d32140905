-- uses: ledger_costs, override_costs
SELECT currency, item_code, unit_cost, cost_source, snapshot_month AS cost_month
FROM ledger_costs
WHERE snapshot_month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, item_code ORDER BY snapshot_month DESC) = 1
UNION ALL
SELECT *, NULL FROM override_costs o
WHERE NOT EXISTS (
    FROM ledger_costs l WHERE l.snapshot_month IS NOT NULL AND l.currency = o.currency AND l.trimmed_code = o.item_code
)
