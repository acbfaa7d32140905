-- Each coded invoice line with its kind and its item's lower median purchase price.
SELECT *, CASE WHEN qty IS NULL OR unit_price IS NULL THEN 'incomplete'
               WHEN qty < 0 OR unit_price < 0 THEN 'cancellation'
               WHEN qty = 0 OR unit_price = 0 THEN 'zero'
               WHEN 2 * unit_price < median_price THEN 'cheap'
               ELSE 'normal' END AS kind
FROM ap_invoices
LEFT JOIN (
    SELECT item_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM ap_invoices
    WHERE qty > 0 AND unit_price > 0
    GROUP BY item_code
) USING (item_code)
WHERE item_code IS NOT NULL
