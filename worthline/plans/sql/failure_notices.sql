-- uses: fetch_quarantine
WITH explanations (reason, explanation) AS (
    VALUES ('unreadable', 'the provider gave no readable answer'),
           ('missing_page', 'part of the answer never arrived'),
           ('missing_entry', 'the answer lacks the cash balance or its currency'),
           ('missing_lookup', 'a product, token or pool is unknown'),
           ('bad_number', 'an amount or price is not a number')
)
SELECT owner_id, date, source, count(DISTINCT fetch_id) AS failed_fetches, format(
    '⚠️ Collecting {} for {} failed: {}.', source, date, string_agg(DISTINCT explanation, '; ' ORDER BY explanation)
) AS message
FROM fetch_quarantine JOIN explanations USING (reason)
GROUP BY owner_id, date, source
