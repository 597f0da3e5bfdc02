-- uses: wallet_coins
SELECT fetch_id, position, symbol,
       CASE WHEN regexp_full_match(raw_amount, '[0-9]+')
           THEN concat_ws('.', coalesce(nullif(ltrim(whole, '0'), ''), '0'), nullif(rtrim(fraction, '0'), ''))
       END AS amount
FROM (
    SELECT *, repeat('0', decimals) || raw_amount AS padded, left(padded, length(raw_amount)) AS whole,
           right(padded, decimals) AS fraction
    FROM wallet_coins
    WHERE kind = 'evm' AND json_type(element) <> 'NULL'
)
