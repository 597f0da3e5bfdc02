WITH balances AS (
    SELECT owner_id, source, name, date, min(balance)::DECIMAL(38, 8) AS balance
    FROM bank_snapshots
    WHERE currency = 'EUR'
    GROUP BY ALL
    HAVING count(DISTINCT balance) = 1
), changes AS (
    SELECT owner_id, source, name, date, round(balance - before, 2) AS change,
           row_number() OVER (PARTITION BY owner_id, date, change ORDER BY source, name) AS turn
    FROM balances
    JOIN (SELECT owner_id, source, name, date + 1 AS date, balance AS before FROM balances)
        USING (owner_id, source, name, date)
)
SELECT owner_id, date, fell.source AS from_source, fell.name AS from_name, rose.source AS to_source,
       rose.name AS to_name, rose.change::DOUBLE AS amount
FROM changes fell JOIN changes rose USING (owner_id, date, turn)
WHERE rose.change >= 10 AND fell.change = -rose.change
