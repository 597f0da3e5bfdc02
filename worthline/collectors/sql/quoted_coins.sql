-- uses: wallet_coins, cosmos_coins, pool_shares, quotes
-- Every listed coin with its scaled amount. `price` is null unless its last quote was a hit.
SELECT coin.*, quote.name AS quote_name, CASE WHEN quote.name IS NOT NULL THEN coalesce(quote.price, 0) END AS price
FROM (
    SELECT *, symbol AS quote_symbol, if(kind = 'evm', number / pow(10, decimals), number) AS amount
    FROM wallet_coins
    WHERE kind IN ('exchange', 'evm', 'solana')
    UNION ALL BY NAME
    SELECT *, token.symbol AS quote_symbol, number / pow(10, coalesce(token.exponent, 0)) AS amount
    FROM cosmos_coins
    UNION ALL BY NAME
    SELECT *, b AS quote_symbol, number * multiplier * 2 / 1e6 AS amount
    FROM pool_shares
) coin
ASOF LEFT JOIN quotes quote
    ON quote.symbol = quote_symbol AND quote.currency = owner_currency AND fetched_at >= quote.quoted_at
