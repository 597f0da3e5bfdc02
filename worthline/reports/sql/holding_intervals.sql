-- uses: investments
WITH days AS (
    SELECT owner_id, source, name, date, sum(amount)::BIGINT AS amount,
           max(date) OVER (PARTITION BY owner_id, source) AS last_date
    FROM investments
    WHERE category = 'stock' AND amount IS NOT NULL
    GROUP BY owner_id, source, name, date
), runs AS (
    SELECT *, date - row_number() OVER (PARTITION BY owner_id, source, name, amount ORDER BY date)::INT AS run
    FROM days
)
SELECT owner_id, source, name, min(date) AS valid_from, max(date) AS valid_to, amount,
       max(date) = last_date AS is_current
FROM runs
GROUP BY owner_id, source, name, amount, run, last_date
