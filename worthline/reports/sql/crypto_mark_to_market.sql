-- uses: quotes
WITH coins AS (
    SELECT owner_id, source, symbol, currency, date, sum(amount) AS amount,
           coalesce(round(sum(portfolio_value::DECIMAL(38, 8)), 2), 0)::DOUBLE AS stored_value
    FROM (SELECT * FROM crypto_snapshots QUALIFY date = max(date) OVER (PARTITION BY owner_id, source))
    WHERE source IS NOT NULL AND type = 'Balance' AND symbol IS NOT NULL AND currency IS NOT NULL
      AND amount IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT symbol, currency, arg_max(price, quoted_at) AS price, max(quoted_at) AS quoted_at
    FROM quotes
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT coins.*, price, quoted_at, amount * price AS market_value
FROM coins LEFT JOIN prices USING (symbol, currency)
