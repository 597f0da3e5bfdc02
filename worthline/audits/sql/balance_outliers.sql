WITH balances AS (
    SELECT owner_id, source, name, date, min(balance)::DECIMAL(38, 8) AS balance
    FROM bank_snapshots
    GROUP BY ALL
    HAVING count(DISTINCT balance) = 1
), changes AS (
    SELECT owner_id, source, name, date, round((balance - before) * 100)::DOUBLE AS cents,
           median(cents) OVER account AS middle
    FROM balances
    JOIN (SELECT owner_id, source, name, date + 1 AS date, balance AS before FROM balances)
        USING (owner_id, source, name, date)
    WINDOW account AS (PARTITION BY owner_id, source, name)
    QUALIFY count(*) OVER account >= 20
)
SELECT owner_id, source, name, date, cents / 100 AS change, middle / 100 AS median_change, spread / 100 AS mad
FROM (SELECT *, median(abs(cents - middle)) OVER (PARTITION BY owner_id, source, name) AS spread FROM changes)
WHERE abs(cents - middle) > 50000 AND abs(cents - middle) > 10 * spread
