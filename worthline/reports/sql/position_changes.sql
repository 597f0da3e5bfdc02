-- uses: investments
WITH lines AS (
    SELECT owner_id, category, source, name, date, round(sum(amount), 6) AS amount
    FROM investments
    WHERE amount IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(date) OVER (PARTITION BY owner_id, category, source ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT owner_id, category, source, date FROM lines)
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT steps.*, name, amount AS held_now FROM steps JOIN lines USING (owner_id, category, source, date)
), earlier AS (
    SELECT steps.*, name, amount AS held_before
    FROM steps
    JOIN (SELECT * RENAME (date AS previous_date) FROM lines) USING (owner_id, category, source, previous_date)
)
SELECT owner_id, category, source, name, date, previous_date,
       CASE
           WHEN held_before IS NULL THEN 'opened'
           WHEN held_now IS NULL THEN 'closed'
           WHEN held_now > held_before THEN 'increased'
           ELSE 'decreased'
       END AS move,
       coalesce(held_before, 0) AS old_amount, coalesce(held_now, 0) AS new_amount
FROM later FULL JOIN earlier USING (owner_id, category, source, name, date, previous_date)
WHERE held_now IS DISTINCT FROM held_before
