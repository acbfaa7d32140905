-- uses: monthly_totals, implied_fx_rates
SELECT report_month, idr.margin_rate AS margin_rate_idr, usd.margin_rate AS margin_rate_usd,
       idr.margin_rate - usd.margin_rate AS margin_gap,
       sales_rate, cost_rate, sales_rate / nullif(cost_rate, 0) - 1 AS rate_drift,
       idr.coverage AS coverage_idr, usd.coverage AS coverage_usd
FROM monthly_totals idr JOIN monthly_totals usd USING (report_month) JOIN implied_fx_rates USING (report_month)
WHERE idr.currency = 'IDR' AND usd.currency = 'USD'
