-- Stock and crypto rows that have a source and a name, with exact copies counted once.
SELECT category, owner_id, date, source, name, amount, current_value, portfolio_value, currency
FROM (
    SELECT DISTINCT 'stock' AS category, * FROM stock_snapshots
    UNION ALL BY NAME
    SELECT DISTINCT 'crypto' AS category, * FROM crypto_snapshots
)
WHERE source IS NOT NULL AND name IS NOT NULL
