-- uses: holdings
-- The counts that the holder sketches estimate.
SELECT category, symbol, grain,
       CASE grain
           WHEN 'week' THEN date_trunc('week', date)
           WHEN 'month' THEN date_trunc('month', date)
           ELSE first_date
       END::DATE AS period_start,
       count(DISTINCT owner_id) AS holders
FROM (
    SELECT *, min(date) OVER (PARTITION BY category, symbol) AS first_date, unnest(['week', 'month', 'all']) AS grain
    FROM holdings
    WHERE symbol IS NOT NULL
)
GROUP BY ALL
