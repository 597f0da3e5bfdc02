-- Every wallet answer once. `elements` is null if its body is unreadable.
SELECT * EXCLUDE (body, document, path),
       CASE WHEN json_type(document, path) = 'ARRAY' THEN json_extract(document, path)::JSON[] END AS elements,
       CASE WHEN elements IS NOT NULL THEN json_extract_string(document, '$.pagination.next_key') END AS next_key
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document,
           CASE kind
               WHEN 'exchange' THEN '$.accounts'
               WHEN 'evm' THEN '$'
               WHEN 'solana' THEN '$.tokens'
               WHEN 'cosmos' THEN '$.balances'
               WHEN 'pools' THEN '$.total_delegated_coins'
           END AS path
    FROM crypto_payloads
)
