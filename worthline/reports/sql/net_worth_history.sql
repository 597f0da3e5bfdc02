-- uses: holdings
WITH days AS (
    SELECT owner_id, date,
           coalesce(round(sum(exact) FILTER (category = 'bank'), 2), 0) AS bank,
           coalesce(round(sum(exact) FILTER (category = 'stock'), 2), 0) AS stock,
           coalesce(round(sum(exact) FILTER (category = 'crypto'), 2), 0) AS crypto,
           bank + stock + crypto AS worth
    FROM holdings
    GROUP BY owner_id, date
)
SELECT day.owner_id, day.date, day.bank::DOUBLE AS bank_total, day.stock::DOUBLE AS stock_total,
       day.crypto::DOUBLE AS crypto_total, day.worth::DOUBLE AS net_worth,
       (day.worth - coalesce(eve.worth, 0))::DOUBLE AS change,
       if(eve.worth > 0, change / eve.worth * 100, 0) AS change_pct,
       CASE WHEN day.worth > 0 THEN (day.stock + day.crypto)::DOUBLE / net_worth END AS invested_share
FROM days day LEFT JOIN days eve ON eve.owner_id = day.owner_id AND eve.date = day.date - 1
