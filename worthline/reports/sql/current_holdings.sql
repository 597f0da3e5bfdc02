-- uses: holdings
SELECT owner_id, category, source, name, date, round(sum(exact), 2)::DOUBLE AS holding_value,
       (max(date) OVER (PARTITION BY owner_id) - date)::INT AS age_days
FROM holdings
WHERE source IS NOT NULL AND name IS NOT NULL
GROUP BY owner_id, category, source, name, date
QUALIFY date = max(date) OVER (PARTITION BY owner_id, category, source)
