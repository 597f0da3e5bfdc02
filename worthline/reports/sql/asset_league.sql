-- uses: holdings
WITH ranked AS (
    SELECT category, date,
           row_number() OVER (PARTITION BY category, date ORDER BY holders DESC, eur_value DESC, symbol)::INT
               AS position,
           symbol, holders, eur_value
    FROM (
        SELECT category, date, symbol, count(DISTINCT owner_id) AS holders,
               coalesce(round(sum(exact) FILTER (currency = 'EUR'), 2), 0)::DOUBLE AS eur_value
        FROM holdings
        WHERE symbol IS NOT NULL
        GROUP BY ALL
    )
)
SELECT ranked.*, previous_position
FROM ranked
LEFT JOIN (SELECT category, date + 1 AS date, symbol, position AS previous_position FROM ranked)
    USING (category, date, symbol)
WHERE position <= 20
