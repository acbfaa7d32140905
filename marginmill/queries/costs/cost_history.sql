-- uses: ledger_costs
SELECT currency, item_code, min(snapshot_month) AS first_month, max(snapshot_month) AS last_month,
       count(*) AS month_count, unit_cost,
       lag(unit_cost) OVER (PARTITION BY currency, item_code ORDER BY min(snapshot_month)) AS previous_cost
FROM (
    SELECT *, year(snapshot_month) * 12 + month(snapshot_month)
              - row_number() OVER (PARTITION BY currency, item_code, unit_cost ORDER BY snapshot_month) AS run
    FROM ledger_costs
    WHERE snapshot_month IS NOT NULL
)
GROUP BY currency, item_code, unit_cost, run
