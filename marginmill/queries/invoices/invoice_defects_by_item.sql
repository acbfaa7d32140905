-- uses: invoice_line_kinds
SELECT item_code, median_price,
       count(*) FILTER (kind = 'incomplete') AS incomplete_lines,
       count(*) FILTER (kind = 'cancellation') AS cancellation_lines,
       count(*) FILTER (kind = 'zero') AS zero_lines,
       count(*) FILTER (kind = 'cheap') AS cheap_lines,
       count(*) FILTER (kind = 'normal') AS normal_lines,
       first(kind ORDER BY invoice_date DESC NULLS LAST, line_id DESC) AS latest_kind
FROM invoice_line_kinds
GROUP BY item_code, median_price
