SELECT delivery_no, line_no, count(*) AS row_count, count(DISTINCT d) AS version_count,
       min(posted_ts) AS first_posted_ts, max(posted_ts) AS last_posted_ts,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS counted_idr,
       (counted_idr - coalesce(first(amount_idr ORDER BY posted_ts DESC, amount_idr DESC NULLS LAST), 0))::DECIMAL(34,4)
           AS excess_idr
FROM deliveries d
GROUP BY delivery_no, line_no
HAVING count(*) > 1
