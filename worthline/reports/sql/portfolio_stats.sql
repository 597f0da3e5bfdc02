-- uses: holdings
SELECT owner_id, date, source, count(*) AS positions,
       coalesce(round(sum(exact), 2), 0)::DOUBLE AS total_value,
       coalesce(round(sum(original_value::DECIMAL(38, 8)) FILTER (original_currency = 'USD'), 2), 0)::DOUBLE
           AS usd_value,
       coalesce(round(sum(original_value::DECIMAL(38, 8)) FILTER (original_currency = 'EUR'), 2), 0)::DOUBLE
           AS eur_value,
       list_sort(list_distinct(list(currency))) AS currencies,
       bool_and(currency IS NOT DISTINCT FROM 'EUR') AS all_eur
FROM holdings
WHERE category = 'stock' AND source IS NOT NULL
GROUP BY ALL
