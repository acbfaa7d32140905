-- uses: monthly_totals
SELECT report_month, currency, last_day(report_month) AS period_end,
       'sales analysis report ' || strftime(report_month, '%Y-%m') || if(currency = 'USD', ' USD', '') AS report_name,
       'SALES ANALYSIS for ' || strftime(report_month, '%b %Y') || ' (' || currency || ')' AS title,
       'Jul-01, 2026' AS run_date_label, line_count, sales, margin_rate
FROM monthly_totals
