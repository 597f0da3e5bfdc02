-- uses: wallet_pages
-- One row per element of a readable wallet answer.
SELECT coins.*, coalesce(preferred_currency, 'EUR') AS owner_currency,
       element ->> if(kind = 'exchange', '$.available_balance.currency', '$.symbol') AS symbol,
       element ->> '$.denom' AS denom,
       coalesce((element ->> '$.decimals')::INT, 0) AS decimals,
       kind = 'evm' AND (element ->> '$.possible_spam') IS NOT DISTINCT FROM 'true' AS spam,
       element ->> (
           CASE kind WHEN 'exchange' THEN '$.available_balance.value' WHEN 'evm' THEN '$.balance' ELSE '$.amount' END
       ) AS raw_amount,
       CASE WHEN regexp_full_match(raw_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           THEN try_cast(raw_amount AS DOUBLE)
       END AS number
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS position
    FROM wallet_pages
) coins
LEFT JOIN owner_configs USING (owner_id)
