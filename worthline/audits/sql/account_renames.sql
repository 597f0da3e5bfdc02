SELECT owner_id, source, iban, date, lag(date) OVER account AS previous_date,
       lag(min(name)) OVER account AS old_name, min(name) AS new_name
FROM bank_snapshots
WHERE source IS NOT NULL AND name IS NOT NULL AND iban <> ''
GROUP BY owner_id, source, iban, date
HAVING count(DISTINCT name) = 1
WINDOW account AS (PARTITION BY owner_id, source, iban ORDER BY date)
QUALIFY old_name <> new_name
