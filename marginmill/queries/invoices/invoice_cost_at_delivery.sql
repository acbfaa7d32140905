-- uses: dated_deliveries
SELECT report_month, d.item_code, count(*) AS line_count, count(price) AS costed_lines,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(amount_idr) FILTER (price IS NOT NULL), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(amount_idr - price * qty), 0)::DECIMAL(38,9) AS margin
FROM dated_deliveries d
ASOF LEFT JOIN (
    SELECT item_code, invoice_date, first(unit_price ORDER BY line_id DESC) AS price
    FROM ap_invoices
    WHERE qty > 0 AND unit_price > 0 AND invoice_date IS NOT NULL
    GROUP BY item_code, invoice_date
) p ON d.item_code = p.item_code AND d.delivery_ts::DATE >= p.invoice_date
WHERE d.item_code IS NOT NULL
GROUP BY report_month, d.item_code
