SELECT conflict_kind, label_text, count(*) AS variant_count,
       first(variant ORDER BY lines DESC, variant) AS main_variant,
       sum(lines)::BIGINT AS line_count, (sum(lines) - max(lines))::BIGINT AS other_lines,
       coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales_idr
FROM (
    SELECT conflict_kind, label_text, variant, count(*) AS lines, sum(amount_idr) AS sales
    FROM (
        SELECT regexp_replace(item_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code, amount_idr,
               unnest(['shared_description', 'split_code']) AS conflict_kind,
               unnest([description, code]) AS label_text,
               unnest([code, description]) AS variant
        FROM deliveries
        WHERE item_code IS NOT NULL AND description IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY conflict_kind, label_text
HAVING count(*) > 1
