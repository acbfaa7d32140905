-- uses: formatted_report_export
SELECT * EXCLUDE (report_month, currency)
FROM formatted_report_export
WHERE report_month = '2026-06-01' AND currency = 'IDR'
