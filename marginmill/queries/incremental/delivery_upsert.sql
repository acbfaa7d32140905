SELECT delivery_no, line_no, posted_ts, min(posted_ts) OVER (PARTITION BY delivery_no, line_no) AS first_posted_ts,
       delivery_ts, buyer, item_code, qty, amount_idr, amount_usd
FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY delivery_no, line_no
    ORDER BY posted_ts DESC, amount_idr DESC NULLS LAST, amount_usd DESC NULLS LAST, qty DESC NULLS LAST,
             delivery_ts DESC NULLS LAST, item_code DESC NULLS LAST, buyer DESC NULLS LAST
) = 1
