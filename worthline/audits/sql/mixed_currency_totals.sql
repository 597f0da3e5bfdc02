-- uses: holdings, latest_rates
SELECT owner_id, date, category, coalesce(round(sum(exact), 2), 0)::DOUBLE AS reported_total,
       count(*) FILTER (is_foreign) AS foreign_rows,
       count(*) FILTER (is_foreign AND lacks_rate) AS unconvertible_rows,
       coalesce(round(sum(if(is_foreign, converted, exact)), 2), 0)::DOUBLE AS corrected_total
FROM (
    SELECT holdings.*, holdings.currency IS DISTINCT FROM coalesce(preferred_currency, 'EUR') AS is_foreign,
           own.rate IS NULL OR owners.rate IS NULL AS lacks_rate,
           round_even(value / own.rate * owners.rate, 2)::DECIMAL(38, 8) AS converted
    FROM holdings
    LEFT JOIN owner_configs USING (owner_id)
    LEFT JOIN latest_rates own ON own.currency = holdings.currency
    LEFT JOIN latest_rates owners ON owners.currency = coalesce(preferred_currency, 'EUR')
)
GROUP BY ALL
HAVING foreign_rows > 0
