-- uses: account_routing
WITH landed AS (
    SELECT account_id, date FROM bank_payloads
    UNION SELECT account_id, date FROM broker_payloads
    UNION SELECT account_id, date FROM crypto_payloads
), due AS (
    SELECT account_id, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM landed))::DATE AS date,
           owner_id
    FROM account_routing
    WHERE decision = 'collect'
)
SELECT due.*, landed.date AS last_landed_date, (due.date - landed.date)::INT AS days_stale
FROM due ASOF LEFT JOIN landed ON landed.account_id = due.account_id AND due.date >= landed.date
WHERE landed.date IS DISTINCT FROM due.date
