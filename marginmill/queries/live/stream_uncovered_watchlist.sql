-- uses: uncovered_lines
SELECT trimmed_code AS item_code, count(*) AS line_count,
       coalesce(sum(qty), 0)::DECIMAL(25,3) AS qty,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS sales_idr,
       min(posted_ts) AS first_posted_ts, max(posted_ts) AS last_posted_ts, min(delivery_ts) AS first_delivery_ts
FROM uncovered_lines
WHERE trimmed_code IS NOT NULL
GROUP BY trimmed_code
