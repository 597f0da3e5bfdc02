-- uses: broker_positions, position_failures, latest_rates
-- The row that each held position of a sound fetch yields, before the newest fetch is picked.
SELECT fetch_id, fetched_at, account_id, position, owner_id, date, source, name, symbol,
       trunc(quantity)::BIGINT AS amount, break_even_price AS purchase_value, price AS current_value,
       round_even(amount * price / coalesce(rate, 1), 2) AS portfolio_value,
       if(rate IS NULL, products.currency, 'EUR') AS currency,
       CASE WHEN rate IS NULL THEN break_even_price END AS original_purchase_value,
       CASE WHEN rate IS NULL THEN price END AS original_current_value,
       round_even(amount * price, 2) AS original_portfolio_value, products.currency AS original_currency
FROM broker_positions
JOIN broker_products products USING (product_id)
LEFT JOIN latest_rates ON latest_rates.currency = products.currency
WHERE held AND fetch_id NOT IN (SELECT fetch_id FROM position_failures)
