-- uses: holdings
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY asset) AS held_by, count(DISTINCT owner_id) OVER () AS n
    FROM (
        SELECT DISTINCT owner_id, category || ':' || symbol AS asset
        FROM holdings
        WHERE symbol IS NOT NULL
        QUALIFY date = max(date) OVER (PARTITION BY owner_id)
    )
)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS holders, a.held_by AS holders_a, b.held_by AS holders_b,
       holders * a.n / (holders_a * holders_b) AS lift
FROM baskets a JOIN baskets b ON a.owner_id = b.owner_id AND a.asset < b.asset
GROUP BY a.asset, b.asset, a.held_by, b.held_by, a.n
HAVING holders >= 3 AND holders * 100 >= a.n
