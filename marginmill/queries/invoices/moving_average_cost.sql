-- Walks through each item's days one at a time.
WITH RECURSIVE days AS MATERIALIZED (
    SELECT item_code, day, sum(bought) AS bought, sum(paid) AS paid, sum(issued) AS issued,
           row_number() OVER (PARTITION BY item_code ORDER BY day) AS day_no
    FROM (
        SELECT item_code, invoice_date AS day, qty AS bought, qty * unit_price AS paid, 0 AS issued
        FROM ap_invoices WHERE qty > 0 AND unit_price > 0
        UNION ALL
        SELECT item_code, delivery_ts::DATE, 0, 0, qty FROM deliveries WHERE qty IS NOT NULL
    )
    WHERE item_code IS NOT NULL AND day IS NOT NULL
    GROUP BY item_code, day
), walk AS (
    SELECT DISTINCT item_code, 0::BIGINT AS day_no, NULL::DATE AS day, 0::DECIMAL(25,3) AS stock, NULL::DOUBLE AS cost
    FROM days
    UNION ALL
    SELECT d.item_code, d.day_no, d.day, greatest(stock + bought - issued, 0),
           CASE WHEN bought = 0 THEN cost
                WHEN cost IS NULL THEN paid / bought
                ELSE (stock * cost + paid) / (stock + bought) END
    FROM walk w JOIN days d ON d.item_code = w.item_code AND d.day_no = w.day_no + 1
)
SELECT item_code, date_trunc('month', day)::DATE AS report_month, stock AS end_stock, cost AS average_cost
FROM walk
WHERE day_no > 0
QUALIFY row_number() OVER (PARTITION BY item_code, report_month ORDER BY day DESC) = 1
