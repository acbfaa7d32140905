-- uses: monthly_priced_lines, ledger_costs
SELECT *, (
    SELECT min(snapshot_month) FROM ledger_costs l
    WHERE l.currency = 'IDR' AND l.item_code = spells.item_code AND l.snapshot_month > spells.last_month
) AS fixed_month
FROM (
    SELECT item_code, min(report_month) AS first_month, max(report_month) AS last_month,
           count(DISTINCT report_month) AS month_count, count(*) AS line_count,
           coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales_idr
    FROM (
        SELECT *, year(report_month) * 12 + month(report_month)
                  - dense_rank() OVER (PARTITION BY item_code ORDER BY report_month) AS run
        FROM monthly_priced_lines
        WHERE currency = 'IDR' AND item_code IS NOT NULL AND unit_cost IS NULL
    )
    GROUP BY item_code, run
) spells
