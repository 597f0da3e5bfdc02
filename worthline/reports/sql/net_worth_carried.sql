-- uses: holdings
WITH reports AS (
    SELECT owner_id, category, source, date, coalesce(sum(exact), 0) AS total
    FROM holdings
    WHERE source IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT owner_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reports
    GROUP BY owner_id
), contributions AS (
    SELECT calendar.*, calendar.date - reports.date AS age, total
    FROM calendar
    LEFT JOIN reports ON reports.owner_id = calendar.owner_id AND calendar.date - reports.date BETWEEN 0 AND 7
    QUALIFY 1 = row_number() OVER (PARTITION BY calendar.owner_id, calendar.date, category, source ORDER BY age)
)
SELECT owner_id, date, coalesce(round(sum(total), 2), 0)::DOUBLE AS net_worth,
       count(*) FILTER (age = 0) AS fresh_sources, count(*) FILTER (age > 0) AS carried_sources
FROM contributions
GROUP BY ALL
