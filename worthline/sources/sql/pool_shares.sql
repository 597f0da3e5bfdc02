-- uses: wallet_coins
SELECT coin.*, split_part(denom, '/', -1) AS pool_id, pools.coins[1].symbol AS a, pools.coins[2].symbol AS b,
       CASE WHEN regexp_full_match(factors.multiplier, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           THEN try_cast(factors.multiplier AS DOUBLE)
       END AS multiplier
FROM wallet_coins coin
LEFT JOIN chain_lookups pools ON pools.endpoint = 'pool' AND pools.lookup_key = split_part(denom, '/', -1)
LEFT JOIN chain_lookups factors ON factors.endpoint = 'multiplier' AND factors.lookup_key = denom
WHERE kind = 'pools'
