WITH sums AS (
    SELECT owner_id, date, original_currency,
           round(sum(amount * purchase_value::DECIMAL(18, 8)::DECIMAL(38, 8)), 4) AS paid,
           round(sum(amount * current_value::DECIMAL(18, 8)::DECIMAL(38, 8)), 4) AS worth,
           count(*) FILTER (current_value > purchase_value) AS winners,
           count(*) FILTER (current_value < purchase_value) AS losers
    FROM (SELECT DISTINCT * FROM stock_snapshots)
    WHERE amount + purchase_value + current_value IS NOT NULL AND original_currency IS NOT NULL
    GROUP BY ALL
)
SELECT owner_id, date, original_currency, paid::DOUBLE AS cost, worth::DOUBLE AS market_value,
       (worth - paid)::DOUBLE AS gain, CASE WHEN paid > 0 THEN gain / cost * 100 END AS gain_pct, winners, losers
FROM sums
