-- uses: daily_summary
SELECT owner_id,
       sum(today_balance::DECIMAL(38, 2))::DOUBLE AS total_today,
       sum(yesterday_balance::DECIMAL(38, 2))::DOUBLE AS total_yesterday,
       sum(change::DECIMAL(38, 2))::DOUBLE AS total_change,
       if(total_yesterday > 0, total_change / total_yesterday * 100, 0) AS total_change_pct,
       list(
           {name: source, today: today_balance, yesterday: yesterday_balance, change: change, change_pct: change_pct}
           ORDER BY source
       ) AS categories
FROM daily_summary
GROUP BY owner_id
