-- uses: holdings
WITH closing AS (
    SELECT owner_id, date_trunc('month', date)::DATE AS month_start, date AS closing_date, category,
           coalesce(source, 'Unknown') AS source, coalesce(exact, 0) AS exact
    FROM holdings
    QUALIFY date = max(date) OVER (PARTITION BY owner_id, month_start)
), statement AS (
    SELECT * EXCLUDE (exact), round(sum(exact), 2) AS total
    FROM (
        SELECT 'source' AS level, * FROM closing
        UNION ALL SELECT 'category', * REPLACE ('*' AS source) FROM closing
        UNION ALL SELECT 'owner', * REPLACE ('*' AS category, '*' AS source) FROM closing
    )
    GROUP BY ALL
), month_before AS (
    SELECT owner_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, level, category, source, total AS before
    FROM statement
)
SELECT owner_id, month_start, level, category, source, closing_date, total::DOUBLE AS closing_value,
       (total - before)::DOUBLE AS change
FROM statement LEFT JOIN month_before USING (owner_id, month_start, level, category, source)
