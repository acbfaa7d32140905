-- uses: rename_routes, priced_lines
SELECT coalesce(smallest, trimmed_code) AS family_code, coalesce(members, 1) AS code_count, count(*) AS line_count,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
       coalesce(sum(costed_sales), 0)::DECIMAL(34,4) AS costed_sales,
       coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin,
       coalesce(sum(margin), 0)::DOUBLE / nullif(sum(costed_sales), 0)::DOUBLE AS margin_rate
FROM priced_lines
LEFT JOIN (SELECT code, min(other_code) AS smallest, count(*) AS members FROM rename_routes GROUP BY code)
    ON code = trimmed_code
WHERE currency = 'IDR' AND item_code IS NOT NULL
GROUP BY family_code, code_count
