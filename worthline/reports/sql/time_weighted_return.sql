-- uses: investments
WITH today AS (
    SELECT owner_id, category, source, name, date, sum(portfolio_value) AS v1, max(current_value) AS p1
    FROM investments
    WHERE current_value > 0 AND portfolio_value > 0
    GROUP BY ALL
), factors AS (
    SELECT owner_id, category, date, count(*) AS positions, sum(v0 * (p1 / p0)) / sum(v0) AS daily_factor
    FROM today
    JOIN (SELECT owner_id, category, source, name, date + 1 AS date, v1 AS v0, p1 AS p0 FROM today)
        USING (owner_id, category, source, name, date)
    GROUP BY ALL
)
SELECT *, product(daily_factor) OVER (PARTITION BY owner_id, category ORDER BY date) AS growth
FROM factors
