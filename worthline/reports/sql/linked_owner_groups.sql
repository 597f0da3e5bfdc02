WITH RECURSIVE identifiers AS (
    SELECT owner_id, 'iban' AS kind, nullif(iban, '') AS identifier FROM bank_snapshots
    UNION
    SELECT owner_id, 'address', if(wallet_address ILIKE '0x%', lower(wallet_address), nullif(wallet_address, ''))
    FROM account_registry
), links AS (
    SELECT DISTINCT a.owner_id AS other, b.owner_id AS neighbour
    FROM identifiers a JOIN identifiers b USING (kind, identifier)
), reach AS (
    SELECT DISTINCT owner_id, owner_id AS other FROM identifiers
    UNION
    SELECT owner_id, neighbour FROM reach JOIN links USING (other)
)
SELECT owner_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY owner_id
