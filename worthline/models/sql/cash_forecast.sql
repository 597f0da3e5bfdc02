WITH balances AS (
    SELECT owner_id, source, name, date, min(balance) AS balance, (SELECT max(date) - 7 FROM bank_snapshots) AS cutoff
    FROM bank_snapshots
    WHERE currency = 'EUR' AND source IS NOT NULL AND name IS NOT NULL
    GROUP BY owner_id, source, name, date
    HAVING count(DISTINCT balance) = 1
), changes AS (
    SELECT now.*, round(100 * (now.balance::DECIMAL(34, 8) - earlier.balance::DECIMAL(34, 8)))::DOUBLE AS cents
    FROM balances AS now JOIN balances AS earlier USING (owner_id, source, name)
    WHERE earlier.date = now.date - 1 AND now.date <= now.cutoff
), days AS (
    SELECT owner_id, source, name, cutoff + unnest(range(1, 8))::INT AS date, balance AS last_balance
    FROM balances
    WHERE date = cutoff
), votes AS (
    SELECT days.*, cents
    FROM days JOIN changes USING (owner_id, source, name)
    WHERE day(changes.date) = day(days.date)
    UNION ALL
    SELECT days.*, coalesce(median(cents), 0)
    FROM days LEFT JOIN changes USING (owner_id, source, name)
    GROUP BY ALL
)
SELECT owner_id, source, name, date, last_balance, balance AS actual,
       last_balance + sum(median(cents)) OVER (PARTITION BY owner_id, source, name ORDER BY date) / 100 AS forecast
FROM votes LEFT JOIN balances USING (owner_id, source, name, date)
GROUP BY owner_id, source, name, date, last_balance, balance
