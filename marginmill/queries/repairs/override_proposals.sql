-- uses: uncovered_lines, invoice_line_kinds
SELECT item_code, uncovered_idr, unit_price AS price_idr, line_id, invoice_date
FROM (
    SELECT trimmed_code AS item_code, coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS uncovered_idr
    FROM uncovered_lines
    WHERE trimmed_code IS NOT NULL
    GROUP BY trimmed_code
)
LEFT JOIN (FROM invoice_line_kinds WHERE kind = 'normal') USING (item_code)
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY invoice_date DESC NULLS LAST, line_id DESC) = 1
