-- uses: latest_invoice_cost, weighted_invoice_cost
SELECT item_code, items.line_count, l.line_id AS latest_line_id, l.unit_cost AS latest_price,
       coalesce(w.qty, 0) AS purchased_qty, w.unit_cost AS weighted_cost
FROM (SELECT item_code, count(*) AS line_count FROM ap_invoices GROUP BY item_code) items
JOIN latest_invoice_cost l USING (item_code)
LEFT JOIN weighted_invoice_cost w USING (item_code)
