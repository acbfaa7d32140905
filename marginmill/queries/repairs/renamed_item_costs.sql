-- uses: rename_routes, cost_table
SELECT currency, item_code, donor_code, hops, unit_cost
FROM (SELECT unnest(['IDR', 'USD']) AS currency, code AS item_code FROM rename_routes WHERE hops = 0)
ANTI JOIN cost_table USING (currency, item_code)
LEFT JOIN (
    SELECT currency, code AS item_code, other_code AS donor_code, hops, unit_cost
    FROM rename_routes JOIN cost_table ON item_code = other_code
) USING (currency, item_code)
QUALIFY row_number() OVER (PARTITION BY currency, item_code ORDER BY hops, donor_code) = 1
