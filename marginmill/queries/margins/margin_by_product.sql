-- uses: monthly_margin_report
SELECT report_month, currency, is_total, label1 AS product, label2 AS product_type, qty,
       sales, costed_sales, margin, margin_rate, coverage, sales_share, margin_share, row_pos
FROM monthly_margin_report
WHERE summary_name = 'product'
