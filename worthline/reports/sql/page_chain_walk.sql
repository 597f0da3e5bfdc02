-- uses: wallet_pages, wallet_coins
WITH RECURSIVE readable AS (
    SELECT fetch_id, page_key, next_key FROM wallet_pages WHERE kind = 'cosmos' AND elements IS NOT NULL
), walk AS (
    SELECT *, [page_key] AS visited FROM readable WHERE page_key = ''
    UNION ALL
    SELECT readable.*, list_append(visited, readable.page_key)
    FROM walk JOIN readable ON readable.fetch_id = walk.fetch_id AND readable.page_key = walk.next_key
    WHERE NOT list_contains(visited, readable.page_key)
), visits AS (
    SELECT fetch_id, page_key, len(visited)::INT AS page_number,
           bool_or(next_key IS NULL) OVER (PARTITION BY fetch_id) AS complete
    FROM walk
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY page_number, coin.position)::INT AS position,
       page_number, denom, raw_amount AS amount, complete
FROM visits JOIN wallet_coins coin USING (fetch_id, page_key)
