-- uses: latest_rates
-- Each broker fetch's cash row, and the reason if the fetch fails.
WITH stated AS (
    SELECT fetches.*, coalesce(preferred_currency, 'EUR') AS owner_currency,
           list_filter(totals, lambda e: e.name = 'totalCash')[-1] AS cash,
           list_filter(totals, lambda e: e.name = 'cashFundCompensationCurrency')[-1].value AS cash_currency
    FROM (SELECT DISTINCT * FROM broker_payloads) fetches
    LEFT JOIN owner_configs USING (owner_id)
), planned AS (
    SELECT stated.*, own.rate AS own_rate, owners.rate AS owner_rate,
           CASE WHEN regexp_full_match(cash.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               THEN try_cast(cash.value AS DOUBLE)
           END AS number,
           cash_currency NOT IN ('EUR', owner_currency) AS differs,
           differs AND own.rate IS NOT NULL AND owners.rate IS NOT NULL AS convertible
    FROM stated
    LEFT JOIN latest_rates own ON own.currency = cash_currency
    LEFT JOIN latest_rates owners ON owners.currency = owner_currency
)
SELECT fetch_id, fetched_at, account_id, owner_id, date, source, 'Flatex' AS name, iban,
       if(convertible, round_even(number / own_rate * owner_rate, 2), number) AS balance,
       if(convertible, owner_currency, cash_currency) AS currency,
       CASE WHEN differs THEN number END AS original_balance,
       CASE WHEN differs THEN cash_currency END AS original_currency,
       CASE
           WHEN totals IS NULL THEN 'unreadable'
           WHEN cash IS NULL OR cash_currency IS NULL THEN 'missing_entry'
           WHEN convertible AND number IS NULL THEN 'bad_number'
       END AS reason
FROM planned
