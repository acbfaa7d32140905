-- Every pair of codes that renames connect, with the fewest links between them.
WITH RECURSIVE renamed AS (
    SELECT regexp_replace(old_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS old_code,
           regexp_replace(new_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS new_code
    FROM item_renames
), links AS MATERIALIZED (
    SELECT DISTINCT unnest([old_code, new_code]) AS code, unnest([new_code, old_code]) AS other_code
    FROM renamed
    WHERE old_code != '' AND new_code != '' AND old_code != new_code
), rings AS (
    SELECT DISTINCT code, 0 AS hops, [code] AS ring, [code] AS seen FROM links
    UNION ALL
    SELECT r.code, hops + 1, list(DISTINCT other_code), seen || list(DISTINCT other_code)
    FROM (SELECT code, hops, seen, unnest(ring) AS member FROM rings) r JOIN links l ON l.code = r.member
    WHERE NOT list_contains(seen, other_code)
    GROUP BY r.code, hops, seen
)
SELECT code, unnest(ring) AS other_code, hops FROM rings
