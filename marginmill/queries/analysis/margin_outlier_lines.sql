-- uses: priced_lines
SELECT report_month, currency, delivery_no, line_no, buyer, item_code, qty, sales, unit_cost, cost_source,
       margin, margin_rate
FROM priced_lines
WHERE above_half
