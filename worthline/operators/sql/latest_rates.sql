SELECT currency, arg_max(rate, rate_date) AS rate, max(rate_date) AS rate_date
FROM fx_rates
WHERE rate > 0 AND currency <> 'EUR'
GROUP BY currency
UNION ALL
SELECT 'EUR', 1, NULL
