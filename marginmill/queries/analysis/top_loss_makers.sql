-- uses: priced_lines
SELECT report_month, currency,
       row_number() OVER (PARTITION BY report_month, currency ORDER BY sum(l.margin), buyer, item_code) AS row_pos,
       buyer, item_code, count(*) AS line_count, sum(qty)::DECIMAL(25,3) AS qty,
       sum(sales)::DECIMAL(34,4) AS sales, sum(margin) AS margin
FROM priced_lines l
WHERE buyer IS NOT NULL AND l.margin IS NOT NULL
GROUP BY report_month, currency, buyer, item_code
HAVING sum(l.margin) < 0
QUALIFY row_pos <= 20
