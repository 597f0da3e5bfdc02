-- uses: wallet_pages, quoted_coins
WITH wanted AS (
    SELECT fetch_id, unnest(['', next_key]) AS page_key FROM wallet_pages WHERE kind = 'cosmos'
), faults AS (
    SELECT fetch_id, 1 AS rank, 'unreadable' AS reason FROM wallet_pages WHERE elements IS NULL
    UNION ALL
    SELECT fetch_id, 2, 'missing_page'
    FROM wanted ANTI JOIN wallet_pages USING (fetch_id, page_key)
    WHERE page_key IS NOT NULL
    UNION ALL
    SELECT fetch_id, 3, 'missing_lookup'
    FROM quoted_coins
    WHERE kind = 'cosmos' AND denom_symbol IS NOT NULL AND token.name IS NULL
       OR kind = 'pools' AND (a IS NULL OR b IS NULL OR multiplier IS NULL)
    UNION ALL
    SELECT fetch_id, 4, 'bad_number'
    FROM quoted_coins
    WHERE number IS NULL AND (kind IN ('exchange', 'pools') OR price IS NOT NULL AND NOT spam)
)
SELECT if(kind = 'pools', 'pool_collect', kind || '_wallet_collect') AS job, fetch_id, owner_id, date, source,
       arg_min(reason, rank) AS reason
FROM faults JOIN wallet_pages USING (fetch_id)
WHERE kind <> 'evm' OR chain IS NOT NULL
GROUP BY ALL
