-- uses: total_view
WITH objects AS (
    SELECT 'bank' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM bank_snapshots
    UNION ALL SELECT 'stock', 'table', count(*) FROM stock_snapshots
    UNION ALL SELECT 'crypto', 'table', count(*) FROM crypto_snapshots
    UNION ALL SELECT 'total', 'view', count(*) FROM total_view
), described AS (
    SELECT 'bank' AS object_name, column_name, column_type FROM (DESCRIBE bank_snapshots)
    UNION ALL SELECT 'stock', column_name, column_type FROM (DESCRIBE stock_snapshots)
    UNION ALL SELECT 'crypto', column_name, column_type FROM (DESCRIBE crypto_snapshots)
    UNION ALL
    SELECT 'total', unnest(['owner_id', 'date', 'total_balance', 'source', 'category']),
           unnest(['BIGINT', 'DATE', 'DOUBLE', 'VARCHAR', 'VARCHAR'])
)
SELECT object_name, column_name, object_kind, replace(lower(column_type), 'varchar', 'string') AS data_type, row_count
FROM objects JOIN described USING (object_name)
