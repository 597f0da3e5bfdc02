-- uses: holdings
-- The columns of owner_segments that do not depend on the clustering.
WITH sums AS (
    SELECT owner_id, category, greatest(round(sum(exact), 2), 0)::DOUBLE AS amount
    FROM (SELECT * FROM holdings QUALIFY date = max(date) OVER (PARTITION BY owner_id))
    GROUP BY owner_id, category
)
SELECT owner_id,
       sum(if(category = 'bank', amount, 0)) / sum(amount) AS bank_share,
       sum(if(category = 'stock', amount, 0)) / sum(amount) AS stock_share,
       sum(if(category = 'crypto', amount, 0)) / sum(amount) AS crypto_share,
       log10(1 + sum(amount)) / 5 AS wealth
FROM sums
GROUP BY owner_id
HAVING sum(amount) > 0
