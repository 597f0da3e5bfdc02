-- uses: source_expansion, fetch_quarantine
WITH fetches AS (
    SELECT 'bank' AS feed, fetch_id, account_id, 'bank' AS kind, NULL AS chain, date, fetched_at FROM bank_payloads
    UNION
    SELECT 'broker', fetch_id, account_id, 'broker', NULL, date, fetched_at FROM broker_payloads
    UNION
    SELECT 'crypto', fetch_id, account_id, kind, if(kind = 'evm', upper(chain), NULL), date, fetched_at
    FROM crypto_payloads
), rejected AS (
    SELECT CASE WHEN job LIKE 'bank%' THEN 'bank' WHEN job LIKE 'broker%' THEN 'broker' ELSE 'crypto' END AS feed,
           fetch_id,
           arg_min(
               reason,
               list_position(['unreadable', 'missing_page', 'missing_entry', 'missing_lookup', 'bad_number'], reason)
           ) AS reason
    FROM fetch_quarantine
    GROUP BY ALL
), calls AS (
    SELECT DISTINCT account_id, kind, upper(chain) AS chain, owner_id, source, (SELECT max(date) FROM fetches) AS date
    FROM source_expansion
)
SELECT calls.*,
       coalesce(
           first(reason ORDER BY fetched_at DESC, fetch_id DESC) FILTER (tried.date = calls.date), 'not_landed'
       ) AS reason,
       max(tried.date) FILTER (tried.reason IS NULL) AS last_success_date
FROM calls
LEFT JOIN (SELECT * FROM fetches LEFT JOIN rejected USING (feed, fetch_id)) AS tried
    ON tried.account_id = calls.account_id AND tried.kind = calls.kind AND tried.chain IS NOT DISTINCT FROM calls.chain
GROUP BY calls.account_id, calls.kind, calls.chain, owner_id, source, calls.date
HAVING last_success_date IS DISTINCT FROM calls.date
