-- The deliveries that belong to a month.
SELECT *, date_trunc('month', delivery_ts)::DATE AS report_month,
       regexp_replace(item_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_code
FROM deliveries
WHERE delivery_ts IS NOT NULL
