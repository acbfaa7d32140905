-- uses: uncovered_lines
SELECT strftime(report_month, '%Y-%m') AS month_label, item_code, description, brand, type3, type2,
       coalesce(sum(qty), 0)::DECIMAL(25,3) AS qty,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS sales_idr,
       row_number() OVER (ORDER BY report_month, sales_idr DESC, item_code, description, brand, type3, type2) AS row_pos
FROM uncovered_lines
WHERE item_code || description || brand || type3 || type2 IS NOT NULL
GROUP BY report_month, item_code, description, brand, type3, type2
