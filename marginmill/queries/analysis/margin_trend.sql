-- uses: margin_by_brand
SELECT this.report_month, currency, brand, this.sales, this.margin,
       sum(past.margin) FILTER (datediff('month', past.report_month, this.report_month) = 1) AS previous_margin,
       this.margin - previous_margin AS margin_change,
       (sum(past.sales) FILTER (year(past.report_month) = year(this.report_month)))::DECIMAL(34,4) AS ytd_sales,
       sum(past.margin) FILTER (year(past.report_month) = year(this.report_month)) AS ytd_margin,
       (sum(past.margin) FILTER (datediff('month', past.report_month, this.report_month) < 3))::DOUBLE
           / nullif(sum(past.costed_sales) FILTER (datediff('month', past.report_month, this.report_month) < 3), 0)
           AS trailing_rate
FROM margin_by_brand this JOIN margin_by_brand past USING (currency, brand, is_total)
WHERE NOT is_total AND past.report_month <= this.report_month
GROUP BY this.report_month, currency, brand, this.sales, this.margin
