WITH versions AS (
    SELECT 'bank' AS category, *, balance AS portfolio_value, count(*) AS copies FROM bank_snapshots GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'stock' AS category, *, count(*) AS copies FROM stock_snapshots GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'crypto' AS category, *, count(*) AS copies FROM crypto_snapshots GROUP BY ALL
)
SELECT category, owner_id, date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       coalesce(round(sum(portfolio_value::DECIMAL(38, 8)), 2), 0)::DOUBLE AS value_after
FROM versions
GROUP BY ALL
