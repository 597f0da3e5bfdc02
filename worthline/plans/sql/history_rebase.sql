-- uses: holdings
WITH rates AS (
    SELECT currency, rate_date, rate FROM fx_rates WHERE rate > 0 AND currency <> 'EUR'
    UNION ALL
    SELECT 'EUR', DATE '0001-01-01', 1
), origins AS (
    SELECT owner_id, date, category, 'USD' AS target,
           original_value IS NOT NULL AND original_currency IS NOT NULL AS recorded,
           if(recorded, original_value, value) AS amount, if(recorded, original_currency, currency) AS code
    FROM holdings
), restated AS (
    SELECT origins.*, if(code = 'USD', amount, round_even(amount / own.rate * usd.rate, 2)) AS dollars
    FROM origins
    ASOF LEFT JOIN rates own ON own.currency = code AND date >= own.rate_date
    ASOF LEFT JOIN rates usd ON usd.currency = target AND date >= usd.rate_date
)
SELECT owner_id, date, category, coalesce(round(sum(dollars::DECIMAL(38, 8)), 2), 0)::DOUBLE AS total_usd,
       count(*) - count(dollars) AS skipped_rows
FROM restated
GROUP BY ALL
