-- uses: broker_positions
SELECT fetch_id, position, product_id, position_type, quantity, price, break_even_price, reported_value,
       coalesce(other_names, []) AS other_entries,
       abs(reported_value - quantity * price) > 0.011 + 0.01 * abs(quantity * price) AS value_mismatch
FROM broker_positions
WHERE element IS NOT NULL
