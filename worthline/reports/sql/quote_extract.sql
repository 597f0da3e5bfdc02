-- uses: quotes
SELECT symbol, currency, quoted_at,
       CASE
           WHEN NOT readable THEN 'unreadable'
           WHEN name IS NULL THEN 'not_found'
           WHEN price IS NULL THEN 'unpriced'
           ELSE 'priced'
       END AS outcome,
       name, price, lead(quoted_at) OVER (PARTITION BY symbol, currency ORDER BY quoted_at) AS valid_until
FROM quotes
