-- The average is rounded in whole millionths, since DuckDB divides decimals as doubles.
SELECT *, ((((amount * 2000000000)::HUGEINT + (qty * 1000)::HUGEINT) // (qty * 2000)::HUGEINT)::DECIMAL(20,0)
           * 0.000001)::DECIMAL(20,6) AS unit_cost
FROM (
    SELECT item_code, count(*) AS line_count, sum(qty)::DECIMAL(25,3) AS qty, sum(qty * unit_price) AS amount
    FROM ap_invoices
    WHERE item_code IS NOT NULL AND qty > 0 AND unit_price > 0
    GROUP BY item_code
)
