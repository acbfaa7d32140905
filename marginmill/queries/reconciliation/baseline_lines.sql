-- IDR lines with the margin of a baseline that knows only unit costs and takes any other cost for zero.
-- uses: priced_lines
SELECT *, sales - if(cost_source = 'unit', unit_cost, 0) * qty AS baseline_margin,
       coalesce(baseline_margin, 0) - coalesce(margin, 0) AS gap
FROM priced_lines
WHERE currency = 'IDR'
