-- uses: monthly_totals
SELECT report_month, idr.sales AS sales_idr, usd.sales AS sales_usd, idr.cost AS cost_idr, usd.cost AS cost_usd,
       idr.sales::DOUBLE / nullif(usd.sales, 0)::DOUBLE AS sales_rate,
       idr.cost::DOUBLE / nullif(usd.cost, 0)::DOUBLE AS cost_rate
FROM monthly_totals idr JOIN monthly_totals usd USING (report_month)
WHERE idr.currency = 'IDR' AND usd.currency = 'USD'
