-- The last usable manual cost of each code.
-- uses: override_prices
SELECT currency, item_code, price AS unit_cost, 'override' AS cost_source
FROM override_prices
WHERE item_code IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, item_code ORDER BY source_row DESC) = 1
