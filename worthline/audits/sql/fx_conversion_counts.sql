-- uses: bank_candidates
SELECT fetch_id, owner_id, date,
       count(name) FILTER (original_currency IS NULL) AS same_currency,
       count(name) FILTER (original_currency <> currency) AS converted,
       count(name) FILTER (original_currency = currency) AS unsupported,
       coalesce(list(DISTINCT currency ORDER BY currency) FILTER (original_currency = currency), [])
           AS unsupported_currencies
FROM (SELECT DISTINCT fetch_id, owner_id, date FROM bank_payloads)
LEFT JOIN bank_candidates USING (fetch_id, owner_id, date)
GROUP BY ALL
