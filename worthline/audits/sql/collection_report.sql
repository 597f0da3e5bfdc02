-- uses: fetch_quarantine, bank_candidates, position_candidates, wallet_candidates
WITH fetches AS (
    SELECT 'bank_collect' AS job, fetch_id, owner_id, date, fetch_id IN (SELECT fetch_id FROM bank_candidates) AS yields
    FROM bank_payloads
    UNION
    SELECT 'broker_positions_collect', fetch_id, owner_id, date, fetch_id IN (SELECT fetch_id FROM position_candidates)
    FROM broker_payloads
    UNION
    SELECT 'broker_cash_collect', fetch_id, owner_id, date, true
    FROM broker_payloads
    UNION
    SELECT if(kind = 'pools', 'pool_collect', kind || '_wallet_collect'), fetch_id, owner_id, date,
           fetch_id IN (SELECT fetch_id FROM wallet_candidates)
    FROM crypto_payloads
    WHERE kind IN ('exchange', 'solana', 'cosmos', 'pools') OR kind = 'evm' AND chain IS NOT NULL
)
SELECT job, date, count(*) AS fetches, count(reason) AS failed_fetches,
       count(*) FILTER (reason IS NULL AND NOT yields) AS empty_fetches, count(DISTINCT owner_id) AS owners,
       count(DISTINCT owner_id) FILTER (reason IS NOT NULL) AS owners_with_failures
FROM fetches LEFT JOIN fetch_quarantine USING (job, fetch_id, owner_id, date)
GROUP BY job, date
