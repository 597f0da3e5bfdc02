-- uses: quotes
WITH RECURSIVE members AS (
    SELECT DISTINCT lookup_key, coin.symbol AS symbol
    FROM (SELECT lookup_key, unnest(coins) AS coin FROM chain_lookups WHERE endpoint = 'pool')
    WHERE coin.symbol IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.symbol, b.symbol AS neighbour
    FROM members a JOIN members b ON a.lookup_key = b.lookup_key AND a.symbol <> b.symbol
), walks AS (
    SELECT DISTINCT symbol, 0 AS hops, symbol AS anchor
    FROM members
    WHERE symbol IN (SELECT symbol FROM quotes WHERE currency = 'EUR' AND price > 0)
    UNION ALL
    SELECT neighbour, hops + 1, min(anchor)
    FROM walks JOIN neighbours USING (symbol)
    WHERE hops < (SELECT count(DISTINCT symbol) FROM members)
    GROUP BY ALL
), nearest AS (
    SELECT symbol, min(hops) AS hops, arg_min(anchor, hops) AS anchor FROM walks GROUP BY symbol
)
SELECT symbol, hops, anchor, (
    SELECT min(step.symbol)
    FROM neighbours JOIN nearest step ON step.symbol = neighbour
    WHERE neighbours.symbol = route.symbol AND step.anchor = route.anchor AND step.hops = route.hops - 1
) AS next_symbol
FROM (SELECT DISTINCT symbol FROM members) LEFT JOIN nearest route USING (symbol)
