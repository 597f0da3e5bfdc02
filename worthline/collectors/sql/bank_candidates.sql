-- uses: bank_accounts, latest_rates
-- The row that each active account yields, before the newest fetch is picked.
SELECT fetch_id, fetched_at, account_id, position, owner_id, date, source,
       coalesce(nullif(account.description, ''), 'Account ' || position) AS name, iban,
       if(convertible, round_even(stated / own_rate * owner_rate, 2), stated) AS balance,
       if(convertible, owner_currency, stated_currency) AS currency,
       CASE WHEN differs THEN stated END AS original_balance,
       CASE WHEN differs THEN stated_currency END AS original_currency
FROM (
    SELECT accounts.*, coalesce(number, 0) AS stated, coalesce(preferred_currency, 'EUR') AS owner_currency,
           own.rate AS own_rate, owners.rate AS owner_rate, stated_currency <> owner_currency AS differs,
           differs AND own.rate IS NOT NULL AND owners.rate IS NOT NULL AS convertible
    FROM bank_accounts accounts
    LEFT JOIN owner_configs USING (owner_id)
    LEFT JOIN latest_rates own ON own.currency = stated_currency
    LEFT JOIN latest_rates owners ON owners.currency = coalesce(preferred_currency, 'EUR')
    WHERE active
)
