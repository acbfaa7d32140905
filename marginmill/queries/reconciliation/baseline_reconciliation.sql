-- uses: baseline_lines
SELECT report_month,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(baseline_margin), 0)::DECIMAL(38,9) AS baseline_margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate,
       coalesce(sum(baseline_margin), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS baseline_rate,
       coalesce(sum(gap) FILTER (unit_cost IS NULL), 0)::DECIMAL(38,9) AS gap_uncosted,
       coalesce(sum(gap) FILTER (cost_source = 'override'), 0)::DECIMAL(38,9) AS gap_override,
       coalesce(sum(gap) FILTER (cost_source NOT IN ('unit', 'override')), 0)::DECIMAL(38,9) AS gap_fallback
FROM baseline_lines
GROUP BY report_month
