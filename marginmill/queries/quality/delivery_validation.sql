SELECT rule_name, count(delivery_no) AS failed_rows,
       coalesce(sum(amount_idr), 0)::DECIMAL(34,4) AS failed_idr,
       failed_rows / (SELECT nullif(count(*), 0) FROM deliveries) AS failed_share
FROM unnest(['no_date', 'no_buyer', 'no_brand', 'no_item_code', 'no_description', 'no_qty', 'no_amount_idr',
             'no_amount_usd', 'no_type', 'padded_code']) rules(rule_name)
LEFT JOIN (
    SELECT delivery_no, amount_idr, unnest([
        if(delivery_ts IS NULL, 'no_date', NULL),
        if(buyer IS NULL, 'no_buyer', NULL),
        if(brand IS NULL, 'no_brand', NULL),
        if(item_code IS NULL, 'no_item_code', NULL),
        if(description IS NULL, 'no_description', NULL),
        if(qty IS NULL, 'no_qty', NULL),
        if(amount_idr IS NULL, 'no_amount_idr', NULL),
        if(amount_usd IS NULL, 'no_amount_usd', NULL),
        if(type2 IS NULL OR type3 IS NULL, 'no_type', NULL),
        if(regexp_matches(item_code, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$'), 'padded_code', NULL)
    ]) AS rule_name
    FROM deliveries
) USING (rule_name)
GROUP BY rule_name
