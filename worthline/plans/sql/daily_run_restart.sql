-- uses: merged_holdings
SELECT owner_id, category, date, count(*) AS row_count, round(sum(exact), 2)::DOUBLE AS total_value
FROM merged_holdings
GROUP BY ALL
