-- uses: quoted_coins
SELECT owner_id, date, kind,
       CASE
           WHEN spam THEN 'spam'
           WHEN price IS NULL THEN 'no_quote'
           WHEN amount IS NULL THEN 'bad_amount'
           WHEN kind = 'evm' AND price = 0 THEN 'unpriced_kept'
           WHEN amount * price <= 1 THEN 'dust'
           ELSE 'kept'
       END AS outcome,
       count(*) AS tokens, count(DISTINCT symbol) AS symbols
FROM quoted_coins
WHERE kind IN ('exchange', 'evm', 'solana')
GROUP BY ALL
