-- One row per fetch and list element, with the element's first filled variant in `account`.
SELECT * EXCLUDE (element),
       CASE
           WHEN element.bank IS NOT NULL THEN 'bank'
           WHEN element.savings IS NOT NULL THEN 'savings'
           WHEN element.joint IS NOT NULL THEN 'joint'
           WHEN element.light IS NOT NULL THEN 'light'
           WHEN element.external IS NOT NULL THEN 'external'
           WHEN element.investment IS NOT NULL THEN 'investment'
       END AS variant,
       coalesce(account.status = 'ACTIVE', false) AS active,
       list_filter(account.alias, lambda a: a.type = 'IBAN')[1].value AS iban,
       CASE WHEN regexp_full_match(account.balance.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           THEN try_cast(account.balance.value AS DOUBLE)
       END AS number,
       coalesce(nullif(account.balance.currency, ''), nullif(account.currency, ''), 'EUR') AS stated_currency
FROM (
    SELECT *, coalesce(
        element.bank, element.savings, element.joint, element.light, element.external, element.investment
    ) AS account
    FROM (
        SELECT * EXCLUDE (accounts), unnest(accounts) AS element, generate_subscripts(accounts, 1)::INT AS position
        FROM (SELECT DISTINCT * FROM bank_payloads)
    )
)
