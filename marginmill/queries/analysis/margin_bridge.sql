-- uses: monthly_priced_lines
WITH items AS (
    SELECT report_month, currency, item_code, sum(qty)::DECIMAL(17,3) AS q, sum(sales) AS s, max(unit_cost) AS c,
           sum(margin) AS m
    FROM monthly_priced_lines
    WHERE margin IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, coalesce(m, 0) - coalesce(m0, 0) AS change, coalesce(q > 0 AND q0 > 0, false) AS comparable
    FROM items
    FULL JOIN (
        SELECT (report_month + INTERVAL 1 MONTH)::DATE, currency, item_code, q, s, c, m FROM items
    ) earlier(report_month, currency, item_code, q0, s0, c0, m0) USING (report_month, currency, item_code)
), months AS (
    SELECT report_month, currency FROM monthly_priced_lines
    INTERSECT
    SELECT (report_month + INTERVAL 1 MONTH)::DATE, currency FROM monthly_priced_lines
)
SELECT report_month, currency, coalesce(sum(change), 0) AS margin_change,
       coalesce(sum((q - q0) * (s0 / q0 - c0)) FILTER (comparable), 0) AS volume_effect,
       coalesce(sum(s - q * (s0 / q0)) FILTER (comparable), 0) AS price_effect,
       coalesce(sum(q * (c0 - c)) FILTER (comparable), 0) AS cost_effect,
       coalesce(sum(change) FILTER (NOT comparable), 0) AS other_effect
FROM months LEFT JOIN pairs USING (report_month, currency)
GROUP BY report_month, currency
