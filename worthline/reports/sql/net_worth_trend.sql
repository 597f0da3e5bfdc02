-- uses: daily_net_worth
SELECT *, min(date) OVER (PARTITION BY owner_id, peak) AS peak_date,
       CASE WHEN peak > 0 THEN (peak - net_worth) / peak * 100 END AS drawdown_pct
FROM (
    SELECT *,
           avg(net_worth) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
           avg(net_worth) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d,
           max(net_worth) OVER days AS peak
    FROM daily_net_worth
    WINDOW days AS (PARTITION BY owner_id ORDER BY date)
)
