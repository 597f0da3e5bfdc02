-- uses: latest_rates
SELECT currency AS from_currency, other.currency AS to_currency, other.rate / rate AS factor,
       rate_date AS from_rate_date, other.rate_date AS to_rate_date
FROM (SELECT *, unnest((SELECT list(latest_rates) FROM latest_rates)) AS other FROM latest_rates)
