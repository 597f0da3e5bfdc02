-- uses: quotes
WITH closes AS (
    SELECT symbol, floor(epoch(quoted_at) / 86400) AS day, arg_max(price, quoted_at) AS price
    FROM quotes
    WHERE currency = 'EUR' AND price > 0
    GROUP BY ALL
), moves AS (
    SELECT today.symbol, today.day, ln(today.price / eve.price) AS log_return
    FROM closes today JOIN closes eve ON eve.symbol = today.symbol AND eve.day = today.day - 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
           THEN corr(a.log_return, b.log_return)
       END AS correlation
FROM moves a JOIN moves b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL
HAVING common_days >= 30
