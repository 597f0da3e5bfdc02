WITH owners AS (
    SELECT *, (SELECT coalesce(list(category), []) FROM account_registry WHERE owner_id = c.owner_id) AS registered
    FROM owner_configs c
)
SELECT owner_id, 1 AS rule_number, 'no_project_id' AS rule,
       'Set project_id to the project that gets the data.' AS message
FROM owners WHERE coalesce(project_id, '') = ''
UNION ALL
SELECT owner_id, 2, 'no_schema_id', 'Set schema_id to the schema that gets the data.'
FROM owners WHERE coalesce(schema_id, '') = ''
UNION ALL
SELECT owner_id, 3, 'nothing_enabled', 'Every category is switched off.'
FROM owners WHERE (bank_enabled OR stock_enabled OR crypto_enabled) IS NOT TRUE
UNION ALL
SELECT owner_id, 4, 'no_bank_accounts', 'Register a bank account, or switch the category off.'
FROM owners WHERE bank_enabled AND 'bank' NOT IN registered
UNION ALL
SELECT owner_id, 5, 'no_stock_accounts', 'Register a stock account, or switch the category off.'
FROM owners WHERE stock_enabled AND 'stock' NOT IN registered
UNION ALL
SELECT owner_id, 6, 'no_crypto_accounts', 'Register a crypto account, or switch the category off.'
FROM owners WHERE crypto_enabled AND 'crypto' NOT IN registered
