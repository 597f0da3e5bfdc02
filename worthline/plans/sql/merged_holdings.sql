-- uses: holdings, account_routing, config_validate
-- uses: bank_candidates, cash_candidates, position_candidates, wallet_candidates
-- The values in the three tables after the eligible fetches have been merged.
WITH candidates AS (
    SELECT 'bank' AS category, 'accounts' AS job, account_id, owner_id, date, source, name, balance AS value,
           (fetched_at, fetch_id, '', position::DOUBLE) AS precedence
    FROM bank_candidates
    UNION ALL
    SELECT 'bank', 'cash', account_id, owner_id, date, source, name, balance, (fetched_at, fetch_id, '', 0)
    FROM cash_candidates
    WHERE reason IS NULL
    UNION ALL
    SELECT 'stock', 'positions', account_id, owner_id, date, source, name, portfolio_value,
           (fetched_at, fetch_id, '', position)
    FROM position_candidates
    UNION ALL
    SELECT 'crypto', kind, account_id, owner_id, date, source, name, portfolio_value, precedence
    FROM wallet_candidates
), per_job AS (
    SELECT *
    FROM candidates
    WHERE account_id IN (SELECT account_id FROM account_routing WHERE decision = 'collect')
      AND owner_id NOT IN (SELECT owner_id FROM config_validate)
    QUALIFY 1 = row_number() OVER (PARTITION BY job, owner_id, date, source, name ORDER BY precedence DESC)
), batch AS (
    SELECT *
    FROM per_job
    QUALIFY 1 = row_number() OVER (
        PARTITION BY category, owner_id, date, source, name
        ORDER BY precedence[1] DESC, precedence[2] DESC, value DESC NULLS LAST
    )
)
SELECT category, owner_id, date, if(job IS NULL, holdings.value, batch.value)::DECIMAL(38, 8) AS exact
FROM holdings FULL JOIN batch USING (category, owner_id, date, source, name)
