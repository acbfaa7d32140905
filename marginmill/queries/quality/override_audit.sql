-- uses: override_prices, ledger_costs
SELECT *,
       CASE WHEN item_code IS NULL THEN 'no_code'
            WHEN price IS NULL THEN 'no_price'
            WHEN EXISTS (
                FROM ledger_costs WHERE snapshot_month IS NULL AND currency = o.currency AND trimmed_code = o.item_code
            ) THEN 'ledger_has_cost'
            WHEN EXISTS (
                FROM override_prices
                WHERE currency = o.currency AND item_code = o.item_code AND source_row > o.source_row
                  AND price IS NOT NULL
            ) THEN 'superseded'
            ELSE 'applied' END AS status,
       EXISTS (FROM override_prices WHERE currency = o.currency AND item_code = o.item_code AND price != o.price)
           AS conflicting
FROM override_prices o
