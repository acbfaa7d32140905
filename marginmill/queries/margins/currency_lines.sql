-- Each dated delivery once per currency, with the labels that reports show.
-- uses: dated_deliveries
SELECT * REPLACE (coalesce(brand, 'ETC') AS brand, if(type3 = 'Others', 'ETC', type3) AS type3),
       unnest(['IDR', 'USD']) AS currency, unnest([amount_idr, amount_usd]) AS sales
FROM dated_deliveries
