-- uses: broker_positions
SELECT DISTINCT fetch_id, owner_id, date, source, 'unreadable' AS reason
FROM broker_payloads
WHERE positions IS NULL
UNION ALL
SELECT fetch_id, owner_id, date, source,
       CASE
           WHEN bool_or(held AND name IS NULL) THEN 'missing_lookup'
           WHEN bool_or(quantity IS NULL OR held AND price IS NULL) THEN 'bad_number'
       END AS reason
FROM broker_positions LEFT JOIN broker_products USING (product_id)
GROUP BY ALL
HAVING reason IS NOT NULL
