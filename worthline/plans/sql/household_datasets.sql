-- uses: holdings, config_validate, summary_record
SELECT owner_id, project_id, schema_id,
       count(*) FILTER (category = 'bank') AS bank_rows, count(*) FILTER (category = 'stock') AS stock_rows,
       count(*) FILTER (category = 'crypto') AS crypto_rows, count(DISTINCT category || date) AS view_rows,
       min(date) AS first_date, max(date) AS last_date, total_today, total_change
FROM owner_configs LEFT JOIN holdings USING (owner_id) LEFT JOIN summary_record USING (owner_id)
WHERE owner_id NOT IN (SELECT owner_id FROM config_validate)
GROUP BY ALL
