-- uses: investments
WITH today AS (
    SELECT owner_id, category, source, name, date, round(sum(amount), 6) AS a1,
           sum(portfolio_value::DECIMAL(38, 8)) AS v1, max(current_value) AS p1
    FROM investments
    WHERE amount > 0 AND current_value > 0 AND portfolio_value > 0
    GROUP BY ALL
), day_before AS (
    SELECT owner_id, category, source, name, date + 1 AS date, a1 AS a0, v1 AS v0, p1 AS p0 FROM today
)
SELECT owner_id, category, date, round(sum(v1) - sum(v0), 2)::DOUBLE AS change,
       coalesce(round(sum(v1) FILTER (v0 IS NULL), 2), 0)::DOUBLE AS opened_value,
       coalesce(round(sum(v0) FILTER (v1 IS NULL), 2), 0)::DOUBLE AS closed_value,
       coalesce(sum(v0 * (p1 - p0) / p0), 0) AS price_effect,
       coalesce(sum(v1 * (a1 - a0) / nullif(a1, 0)), 0) AS quantity_effect
FROM today FULL JOIN day_before USING (owner_id, category, source, name, date)
GROUP BY ALL
HAVING count(v0) > 0 AND count(v1) > 0
