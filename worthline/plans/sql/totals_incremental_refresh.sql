-- uses: bank_collect
SELECT owner_id, date,
       round(sum(if(collected, batch.balance, stored.balance)::DECIMAL(38, 8)), 2)::DOUBLE AS total_balance,
       round(sum(stored.balance::DECIMAL(38, 8)), 2)::DOUBLE AS previous_total,
       count(collected) > 0 AS refreshed
FROM bank_snapshots stored
FULL JOIN (SELECT *, true AS collected FROM bank_collect) batch USING (owner_id, date, source, name)
GROUP BY ALL
