-- uses: bank_accounts
SELECT fetch_id, position, finding, owner_id, variant
FROM (
    SELECT *, unnest(CASE
        WHEN variant IS NULL THEN ['no_variant']
        WHEN NOT active THEN ['inactive']
        ELSE [
            CASE WHEN coalesce(account.description, '') = '' THEN 'name_fallback' END,
            CASE WHEN iban IS NULL THEN 'no_iban' END,
            CASE WHEN number IS NULL THEN 'balance_zeroed' END,
            CASE WHEN coalesce(account.balance.currency, '') = ''
                THEN if(account.currency <> '', 'account_currency', 'default_currency')
            END
        ]
    END) AS finding
    FROM bank_accounts
)
WHERE finding IS NOT NULL
