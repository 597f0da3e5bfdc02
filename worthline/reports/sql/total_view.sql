-- uses: holdings
SELECT owner_id, date, round(sum(exact), 2)::DOUBLE AS total_balance,
       any_value(CASE category
           WHEN 'bank' THEN coalesce(bank_label, 'bank-accounts')
           WHEN 'stock' THEN coalesce(stock_label, 'stocks')
           ELSE coalesce(crypto_label, 'crypto')
       END) AS source,
       category
FROM holdings LEFT JOIN owner_configs USING (owner_id)
GROUP BY owner_id, date, category
