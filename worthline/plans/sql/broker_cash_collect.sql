-- uses: cash_candidates
SELECT * EXCLUDE (fetch_id, fetched_at, account_id, reason)
FROM cash_candidates
WHERE reason IS NULL
QUALIFY 1 = row_number() OVER (PARTITION BY owner_id, date, source ORDER BY fetched_at DESC, fetch_id DESC)
