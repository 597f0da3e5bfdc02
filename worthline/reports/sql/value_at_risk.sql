-- uses: latest_rates
WITH held AS (
    SELECT owner_id, date, [category, name, symbol, price_currency] AS asset, current_value, portfolio_value, currency
    FROM (
        SELECT DISTINCT 'stock' AS category, original_currency AS price_currency, * FROM stock_snapshots
        UNION ALL BY NAME
        SELECT DISTINCT 'crypto' AS category, currency AS price_currency, * FROM crypto_snapshots
    )
    WHERE name IS NOT NULL
), prices AS (
    SELECT asset, date, list_sort(list(current_value))[(count(*) + 1) // 2] AS price
    FROM held WHERE current_value > 0 GROUP BY asset, date
), gains AS (
    SELECT asset, today.date AS scenario, today.price / before.price - 1 AS gain
    FROM prices today JOIN prices before USING (asset) WHERE before.date = today.date - 1
), scenarios AS (
    SELECT min(date) + unnest(range(1, max(date) - min(date) + 1))::INT AS scenario FROM held
), positions AS (
    SELECT owner_id, date, asset, coalesce(portfolio_value / rate, 0) AS worth
    FROM held LEFT JOIN latest_rates USING (currency)
    QUALIFY date = max(date) OVER (PARTITION BY owner_id)
), worst AS (
    SELECT owner_id, sum(-worth * coalesce(gain, 0)) AS loss
    FROM positions CROSS JOIN scenarios LEFT JOIN gains USING (asset, scenario)
    GROUP BY owner_id, scenario
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY loss DESC) <= ceil(count(*) OVER (PARTITION BY owner_id) / 20)
)
SELECT owner_id, date, exposure_eur, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT owner_id, date, sum(worth) AS exposure_eur FROM positions GROUP BY ALL) LEFT JOIN worst USING (owner_id)
GROUP BY ALL
