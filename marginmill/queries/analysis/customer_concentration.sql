-- uses: priced_lines
SELECT *, row_number() OVER ranked AS row_pos, sum(margin) OVER ranked AS cumulative_margin,
       cumulative_margin::DOUBLE / nullif(sum(margin) OVER (PARTITION BY currency), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT currency, buyer,
           coalesce(sum(sales), 0)::DECIMAL(34,4) AS sales,
           coalesce(sum(margin), 0)::DECIMAL(38,9) AS margin
    FROM priced_lines
    WHERE buyer IS NOT NULL
    GROUP BY currency, buyer
)
WINDOW ranked AS (PARTITION BY currency ORDER BY margin DESC, buyer)
