-- uses: holdings
WITH assets AS (
    SELECT owner_id, category, name, round(sum(exact), 2)::DOUBLE AS asset_value
    FROM (SELECT * FROM holdings QUALIFY date = max(date) OVER (PARTITION BY owner_id))
    WHERE name IS NOT NULL
    GROUP BY ALL
    HAVING asset_value > 0
)
SELECT owner_id, row_number() OVER (owned ORDER BY asset_value DESC, category, name)::INT AS position,
       category, name, asset_value, asset_value / sum(asset_value) OVER owned AS share,
       sum(asset_value ** 2) OVER owned / sum(asset_value) OVER owned ** 2 AS concentration
FROM assets
WINDOW owned AS (PARTITION BY owner_id)
QUALIFY position <= 5
