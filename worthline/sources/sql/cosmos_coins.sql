-- uses: wallet_coins
SELECT coin.*, nullif(denoms.symbol, '') AS denom_symbol, tokens.coins[1] AS token
FROM wallet_coins coin
LEFT JOIN chain_lookups denoms ON denoms.endpoint = 'denom' AND denoms.lookup_key = coin.denom
LEFT JOIN chain_lookups tokens ON tokens.endpoint = 'token' AND tokens.lookup_key = nullif(denoms.symbol, '')
WHERE kind = 'cosmos'
