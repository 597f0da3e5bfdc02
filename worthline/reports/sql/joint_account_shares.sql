-- uses: latest_rates
WITH valued AS (
    SELECT owner_id, date, if(iban <> '', [iban], [owner_id::VARCHAR, source, name]) AS account,
           if(currency = 'EUR', balance, round_even(balance / rate, 2)) AS eur
    FROM bank_snapshots LEFT JOIN latest_rates USING (currency)
), held AS (
    SELECT DISTINCT owner_id, date, account, max(eur) OVER same AS eur, count(DISTINCT owner_id) OVER same AS holders
    FROM valued WINDOW same AS (PARTITION BY account, date)
)
SELECT owner_id, date, 'EUR' AS currency,
       round(sum(coalesce(eur, 0)::DECIMAL(38, 8)), 2)::DOUBLE AS bank_total,
       round(sum(if(holders > 1, coalesce(eur, 0), 0)::DECIMAL(38, 8)), 2)::DOUBLE AS joint_total,
       round(sum(coalesce(eur / holders, 0)::DECIMAL(38, 8)), 2)::DOUBLE AS own_total,
       count(*) - count(eur) AS unvalued_accounts
FROM held
GROUP BY owner_id, date
