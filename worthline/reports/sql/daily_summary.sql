-- uses: total_view
WITH recent AS (
    SELECT *, coalesce(total_balance, 0)::DECIMAL(38, 2) AS total, max(date) OVER (PARTITION BY owner_id) AS today
    FROM total_view
    QUALIFY date >= today - 1
), labelled AS (
    SELECT owner_id, source, today, sum(if(date = today, total, 0)) AS now, sum(if(date < today, total, 0)) AS before
    FROM recent
    GROUP BY ALL
)
SELECT owner_id, source, today AS date, now::DOUBLE AS today_balance, before::DOUBLE AS yesterday_balance,
       (now - before)::DOUBLE AS change, if(before > 0, change / yesterday_balance * 100, 0) AS change_pct
FROM labelled
