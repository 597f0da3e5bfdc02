WITH stored AS (
    SELECT 'bank' AS category, *, balance AS portfolio_value FROM bank_snapshots
    UNION ALL BY NAME SELECT 'stock' AS category, * FROM stock_snapshots
    UNION ALL BY NAME SELECT 'crypto' AS category, * FROM crypto_snapshots
), keys AS (
    SELECT category, owner_id, date, count(*) AS copies, sum(portfolio_value::DECIMAL(38, 8)) AS total,
           CASE
               WHEN source IS NULL OR name IS NULL THEN 'null_key'
               WHEN count(DISTINCT stored) > 1 THEN 'conflict'
               WHEN count(*) > 1 THEN 'copies'
           END AS fault
    FROM stored
    GROUP BY category, owner_id, date, source, name
)
SELECT category, owner_id, date, fault, count(*) AS key_count, sum(copies)::BIGINT AS row_count,
       coalesce(round(sum(total), 2), 0)::DOUBLE AS affected_value
FROM keys
WHERE fault IS NOT NULL
GROUP BY ALL
