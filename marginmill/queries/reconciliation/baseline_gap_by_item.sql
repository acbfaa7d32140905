-- uses: baseline_lines
SELECT report_month,
       row_number() OVER (PARTITION BY report_month ORDER BY abs(gap) DESC, item_code NULLS FIRST) AS row_pos,
       item_code, sales, margin, baseline_margin, gap,
       gap::DOUBLE / nullif(sum(gap) OVER (PARTITION BY report_month), 0)::DOUBLE AS gap_share
FROM (
    SELECT report_month, item_code,
           coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
           coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
           coalesce(sum(baseline_margin), 0)::DECIMAL(38,9) AS baseline_margin,
           coalesce(sum(baseline_margin), 0) - coalesce(sum(margin), 0) AS gap
    FROM baseline_lines
    GROUP BY report_month, item_code
)
WHERE gap != 0
