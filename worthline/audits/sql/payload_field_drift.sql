-- uses: wallet_coins
WITH objects AS (
    SELECT kind, date, element, count(*) OVER (PARTITION BY kind, date) AS objects
    FROM wallet_coins
    WHERE json_type(element) = 'OBJECT'
)
SELECT kind, date, field, count(*) AS present,
       count(*) FILTER (json_type(element, '/' || field) = 'NULL') AS null_values,
       objects - count(*) AS absent, min(date) OVER (PARTITION BY kind, field) AS first_date,
       CASE kind
           WHEN 'exchange' THEN field = 'available_balance'
           WHEN 'evm' THEN field IN ('symbol', 'name', 'decimals', 'possible_spam', 'balance')
           WHEN 'solana' THEN field IN ('symbol', 'amount')
           ELSE field IN ('denom', 'amount')
       END AS expected
FROM (SELECT *, unnest(json_keys(element)) AS field FROM objects)
GROUP BY kind, date, field, objects
