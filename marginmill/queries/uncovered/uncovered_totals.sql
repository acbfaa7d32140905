-- uses: uncovered_lines
SELECT coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS uncovered_idr,
       count(*) AS uncovered_lines,
       count(DISTINCT trimmed_code) AS uncovered_codes
FROM uncovered_lines
