-- uses: merged_holdings
WITH totals AS (
    SELECT owner_id, date, category, coalesce(round(sum(exact), 2), 0) AS total,
           max(date) OVER (PARTITION BY owner_id) AS today
    FROM merged_holdings
    GROUP BY owner_id, date, category
), labelled AS (
    SELECT owner_id, today,
           CASE category
               WHEN 'bank' THEN coalesce(bank_label, 'bank-accounts')
               WHEN 'stock' THEN coalesce(stock_label, 'stocks')
               ELSE coalesce(crypto_label, 'crypto')
           END AS source,
           sum(if(date = today, total, 0)) AS now, sum(if(date < today, total, 0)) AS before
    FROM totals LEFT JOIN owner_configs USING (owner_id)
    WHERE date >= today - 1
    GROUP BY ALL
)
SELECT owner_id, source, today AS date, now::DOUBLE AS today_balance, before::DOUBLE AS yesterday_balance,
       (now - before)::DOUBLE AS change, if(before > 0, change / yesterday_balance * 100, 0) AS change_pct
FROM labelled
