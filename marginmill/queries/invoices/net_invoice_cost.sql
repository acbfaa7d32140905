-- uses: invoice_cancellation_pairs
WITH bought AS (
    SELECT item_code, qty, unit_price, is_incidental,
           2 * sum(qty * unit_price) OVER (PARTITION BY item_code ORDER BY unit_price DESC)
               >= sum(qty * unit_price) OVER (PARTITION BY item_code) AS half_is_spent
    FROM ap_invoices i ANTI JOIN invoice_cancellation_pairs p ON p.purchase_line_id = i.line_id
    WHERE item_code IS NOT NULL AND qty > 0 AND unit_price > 0 AND is_incidental IS NOT TRUE
), standing AS (
    FROM bought
    QUALIFY is_incidental IS FALSE
        OR 2 * unit_price >= max(unit_price) FILTER (half_is_spent) OVER (PARTITION BY item_code)
)
SELECT *, ((((amount * 2000000000)::HUGEINT + (qty * 1000)::HUGEINT) // (qty * 2000)::HUGEINT)::DECIMAL(20,0)
           * 0.000001)::DECIMAL(20,6) AS unit_cost
FROM (
    SELECT item_code, count(*) AS line_count, sum(qty)::DECIMAL(25,3) AS qty, sum(qty * unit_price) AS amount
    FROM standing
    GROUP BY item_code
)
