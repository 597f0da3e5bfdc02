-- The rows of all three snapshot tables. `exact` is the value as a decimal, for sums that must not drift.
SELECT *, value::DECIMAL(38, 8) AS exact
FROM (
    SELECT 'bank' AS category, owner_id, date, source, name, balance AS value, currency,
           original_balance AS original_value, original_currency, NULL AS symbol
    FROM bank_snapshots
    UNION ALL
    SELECT 'stock', owner_id, date, source, name, portfolio_value, currency,
           original_portfolio_value, original_currency, symbol
    FROM stock_snapshots
    UNION ALL
    SELECT 'crypto', owner_id, date, source, name, portfolio_value, currency,
           original_portfolio_value, original_currency, symbol
    FROM crypto_snapshots
)
