-- uses: priced_lines
SELECT DISTINCT delivery_no, line_no, item_code, if(above_half, 'above_half', 'below_cost') AS alert_kind, unit_cost
FROM priced_lines
WHERE currency = 'IDR' AND (above_half OR margin_rate < 0)
