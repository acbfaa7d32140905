-- uses: dated_deliveries
SELECT delivery_no, line_no, delivery_ts, amount_idr, amount_usd,
       amount_idr::DOUBLE / nullif(amount_usd, 0)::DOUBLE AS line_rate,
       nullif(sum(amount_idr) OVER month, 0)::DOUBLE / nullif(sum(amount_usd) OVER month, 0)::DOUBLE AS sales_rate
FROM dated_deliveries
WINDOW month AS (PARTITION BY report_month)
QUALIFY line_rate / sales_rate NOT BETWEEN 0.9 AND 1.1
