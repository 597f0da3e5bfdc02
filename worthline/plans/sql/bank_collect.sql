-- uses: bank_candidates
SELECT * EXCLUDE (fetch_id, fetched_at, account_id, position)
FROM bank_candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY owner_id, date, source, name ORDER BY fetched_at DESC, fetch_id DESC, position DESC
)
