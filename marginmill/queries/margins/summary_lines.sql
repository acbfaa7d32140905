-- Each priced line once for every summary; label1 is null where it is left out.
-- uses: priced_lines
SELECT report_month, delivery_ts, currency, sales, costed_sales, margin,
       unnest(['customer', 'product', 'item', 'brand']) AS summary_name,
       unnest([buyer, if(type2 IS NULL, NULL, type3), description, brand]) AS label1,
       unnest([NULL, type2, NULL, NULL]) AS label2,
       unnest([NULL, coalesce(qty, 0), coalesce(qty, 0), NULL]) AS qty
FROM priced_lines
