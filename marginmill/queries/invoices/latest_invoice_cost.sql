SELECT item_code, line_id, invoice_date, unit_price AS unit_cost
FROM ap_invoices
WHERE item_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY invoice_date DESC NULLS LAST, line_id DESC) = 1
