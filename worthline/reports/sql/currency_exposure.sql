-- uses: holdings
SELECT *, gross_value / nullif(sum(gross_value) OVER (PARTITION BY owner_id, date), 0) AS share
FROM (
    SELECT owner_id, date,
           if(category = 'crypto', 'crypto', coalesce(original_currency, currency, 'unknown')) AS exposure,
           coalesce(round(sum(exact), 2), 0)::DOUBLE AS net_value,
           coalesce(round(sum(abs(exact)), 2), 0)::DOUBLE AS gross_value
    FROM holdings
    GROUP BY ALL
)
