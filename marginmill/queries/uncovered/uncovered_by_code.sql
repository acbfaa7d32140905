-- uses: uncovered_lines
SELECT item_code, description, brand, type3, type2,
       coalesce(sum(qty), 0)::DECIMAL(25,3) AS qty,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS sales_idr,
       count(*) AS line_count,
       row_number() OVER (ORDER BY sales_idr DESC, item_code, description, brand, type3, type2) AS row_pos
FROM uncovered_lines
WHERE item_code || description || brand || type3 || type2 IS NOT NULL
GROUP BY item_code, description, brand, type3, type2
