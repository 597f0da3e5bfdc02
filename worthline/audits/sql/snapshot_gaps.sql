-- uses: holdings
WITH present AS (
    SELECT owner_id, category, source, date, coalesce(round(sum(exact), 2), 0)::DOUBLE AS total,
           lead(date) OVER (PARTITION BY owner_id, category, source ORDER BY date) AS resumed,
           max(date) OVER () AS last_date
    FROM holdings
    GROUP BY owner_id, category, source, date
)
SELECT owner_id, category, source, date + 1 AS gap_start, coalesce(resumed - 1, last_date) AS gap_end,
       (gap_end - date)::INT AS gap_days, gap_end = last_date AS ongoing, total AS last_value
FROM present
WHERE source IS NOT NULL AND gap_end > date
