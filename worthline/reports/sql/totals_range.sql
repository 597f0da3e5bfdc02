-- uses: total_view
SELECT request, owner_id, date, category, source, total_balance,
       row_number() OVER (PARTITION BY request, owner_id ORDER BY date DESC, source, category)::INT AS position
FROM (
    SELECT 'all' AS request, * FROM total_view
    UNION ALL SELECT 'from', * FROM total_view WHERE date >= '2025-03-15'
    UNION ALL SELECT 'to', * FROM total_view WHERE date <= '2025-01-20'
    UNION ALL SELECT 'between', * FROM total_view WHERE date BETWEEN '2025-02-01' AND '2025-02-28'
)
