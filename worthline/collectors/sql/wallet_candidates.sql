-- uses: quoted_coins, wallet_failures
-- The row that each kept coin of a sound fetch yields. Under one key the greatest `precedence` wins.
SELECT kind, account_id, fetch_id,
       (fetched_at, fetch_id, if(kind = 'cosmos', denom, ''), if(kind = 'cosmos', amount, position)) AS precedence,
       owner_id, date, if(kind = 'evm', source || ' ' || upper(chain), source) AS source,
       CASE kind WHEN 'cosmos' THEN token.name WHEN 'pools' THEN a || ' / ' || b || ' Pool' ELSE quote_name END AS name,
       if(kind = 'pools', 'DeFi', 'Balance') AS type, if(kind = 'pools', a || '/' || b, quote_symbol) AS symbol,
       amount, price AS current_value, round_even(amount * price, 2) AS portfolio_value, owner_currency AS currency
FROM quoted_coins
WHERE fetch_id NOT IN (SELECT fetch_id FROM wallet_failures)
  AND (kind <> 'evm' OR chain IS NOT NULL AND NOT spam)
  AND (amount * price > 1 OR kind = 'evm' AND price = 0)
