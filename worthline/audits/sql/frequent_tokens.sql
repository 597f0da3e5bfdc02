-- uses: wallet_coins
SELECT lower(chain) AS chain, symbol, count(*) AS occurrences,
       sum(count(*)) OVER (PARTITION BY lower(chain))::BIGINT AS chain_tokens
FROM wallet_coins
WHERE kind = 'evm' AND chain IS NOT NULL AND symbol IS NOT NULL
GROUP BY lower(chain), symbol
QUALIFY occurrences * 200 >= chain_tokens
