-- uses: position_failures, cash_candidates, wallet_failures
SELECT DISTINCT 'bank_collect' AS job, fetch_id, owner_id, date, source, 'unreadable' AS reason
FROM bank_payloads
WHERE accounts IS NULL
UNION ALL
SELECT 'broker_positions_collect', * FROM position_failures
UNION ALL
SELECT 'broker_cash_collect', fetch_id, owner_id, date, source, reason FROM cash_candidates WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM wallet_failures
