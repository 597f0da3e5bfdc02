-- uses: broker_positions, cosmos_coins, pool_shares
SELECT lookup, lookup_key, count(DISTINCT fetch_id) AS fetches, count(DISTINCT owner_id) AS owners,
       min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'product' AS lookup, product_id AS lookup_key, fetch_id, owner_id, date
    FROM broker_positions ANTI JOIN broker_products USING (product_id)
    WHERE position_type = 'PRODUCT'
    UNION ALL SELECT 'denom', denom, fetch_id, owner_id, date FROM cosmos_coins WHERE denom_symbol IS NULL
    UNION ALL SELECT 'token', denom_symbol, fetch_id, owner_id, date FROM cosmos_coins WHERE token.name IS NULL
    UNION ALL SELECT 'pool', pool_id, fetch_id, owner_id, date FROM pool_shares
              WHERE denom IS NOT NULL AND (a IS NULL OR b IS NULL)
    UNION ALL SELECT 'multiplier', denom, fetch_id, owner_id, date FROM pool_shares WHERE multiplier IS NULL
)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
