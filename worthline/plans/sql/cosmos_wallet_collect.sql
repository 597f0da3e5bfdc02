-- uses: wallet_candidates
SELECT * EXCLUDE (kind, account_id, fetch_id, precedence)
FROM wallet_candidates
WHERE kind = 'cosmos'
QUALIFY 1 = row_number() OVER (PARTITION BY owner_id, date, source, name ORDER BY precedence DESC)
