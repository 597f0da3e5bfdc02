-- uses: holdings
SELECT owner_id, date, coalesce(round(sum(exact), 2), 0)::DOUBLE AS net_worth
FROM holdings
GROUP BY ALL
