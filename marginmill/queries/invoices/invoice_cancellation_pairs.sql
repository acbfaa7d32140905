-- A cancellation's partner is the latest earlier purchase such that the lines between them cancel out.
WITH lines AS (
    SELECT line_id, supplier_name, item_code, invoice_date, abs(qty) AS size, abs(unit_price) AS price,
           if(qty < 0 OR unit_price < 0, -1, 1) AS step,
           row_number() OVER twins AS position, sum(step) OVER twins AS balance
    FROM ap_invoices
    WHERE qty * unit_price IS NOT NULL AND least(qty, unit_price) != 0
    WINDOW twins AS (
        PARTITION BY supplier_name, item_code, abs(qty), abs(unit_price) ORDER BY invoice_date NULLS FIRST, line_id
    )
)
SELECT c.line_id, c.item_code, p.line_id AS purchase_line_id, (c.invoice_date - p.invoice_date)::INT AS days_between
FROM (FROM lines WHERE step = -1) c
ASOF LEFT JOIN (FROM lines WHERE step = 1) p
    ON p.supplier_name = c.supplier_name AND p.item_code = c.item_code AND p.size = c.size AND p.price = c.price
    AND p.balance = c.balance + 1 AND c.position > p.position
