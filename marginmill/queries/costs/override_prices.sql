-- Each manual cost once per currency, with its code trimmed and its price read as a number.
SELECT source_row, currency,
       regexp_replace(item_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS item_code,
       try_cast(regexp_extract(cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                AS DECIMAL(20,6)) AS price
FROM (SELECT *, unnest(['IDR', 'USD']) AS currency, unnest([price_idr, price_usd]) AS cell FROM cost_overrides)
