-- uses: cost_table
SELECT * FROM cost_table ORDER BY currency, item_code LIMIT 5
