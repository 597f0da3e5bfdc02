-- uses: investments
WITH RECURSIVE days AS (
    SELECT owner_id, source, name, date, sum(amount) AS a, sum(portfolio_value) AS v
    FROM investments
    WHERE category = 'stock' AND currency = 'EUR' AND amount > 0 AND portfolio_value > 0
    GROUP BY ALL
), periods AS (
    SELECT owner_id, min(date) AS first_date, max(date) AS last_date
    FROM days
    GROUP BY ALL
    HAVING first_date < last_date
), payments AS (
    SELECT owner_id, (last_date - date) / (last_date - first_date) AS remaining,
           (a - lag(a, 1, 0) OVER held) * v / a - if(lead(date) OVER held IS NULL, v, 0) AS payment
    FROM days JOIN periods USING (owner_id)
    WINDOW held AS (PARTITION BY owner_id, source, name ORDER BY date)
), halvings AS (
    SELECT owner_id, 0 AS step, 0.1::DOUBLE AS low, 10::DOUBLE AS high
    FROM payments
    GROUP BY owner_id
    HAVING sum(payment * pow(0.1, remaining)) < -0.01 AND sum(payment * pow(10, remaining)) > 0.01
    UNION ALL
    SELECT owner_id, step + 1, if(miss < 0, middle, low), if(miss < 0, high, middle)
    FROM (
        SELECT owner_id, step, low, high, (low + high) / 2 AS middle,
               sum(payment * pow((low + high) / 2, remaining)) AS miss
        FROM halvings JOIN payments USING (owner_id)
        WHERE step < 60
        GROUP BY ALL
    )
)
SELECT periods.*, low AS growth
FROM periods LEFT JOIN (SELECT * FROM halvings WHERE step = 60) USING (owner_id)
