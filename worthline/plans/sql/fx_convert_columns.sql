-- uses: latest_rates
WITH planned AS (
    SELECT stock.*, coalesce(preferred_currency, 'EUR') AS owner_currency, own.rate AS rate, owners.rate AS owner_rate,
           original_currency IS DISTINCT FROM owner_currency AS tried,
           tried AND own.rate IS NOT NULL AND owners.rate IS NOT NULL AS done
    FROM stock_snapshots stock
    LEFT JOIN owner_configs USING (owner_id)
    LEFT JOIN latest_rates own ON own.currency = original_currency
    LEFT JOIN latest_rates owners ON owners.currency = coalesce(preferred_currency, 'EUR')
), sound AS (
    SELECT *
    FROM planned
    QUALIFY NOT bool_or(done AND purchase_value + current_value + original_portfolio_value IS NULL)
        OVER (PARTITION BY owner_id, date, source)
)
SELECT owner_id, date, source, name, symbol, amount,
       if(done, round_even(s.purchase_value / rate * owner_rate, 2), s.purchase_value) AS purchase_value,
       if(done, round_even(s.current_value / rate * owner_rate, 2), s.current_value) AS current_value,
       if(done, round_even(s.original_portfolio_value / rate * owner_rate, 2), s.original_portfolio_value)
           AS portfolio_value,
       if(done, owner_currency, s.original_currency) AS currency,
       CASE WHEN tried THEN s.purchase_value END AS original_purchase_value,
       CASE WHEN tried THEN s.current_value END AS original_current_value,
       CASE WHEN tried THEN s.original_portfolio_value END AS original_portfolio_value,
       CASE WHEN tried THEN s.original_currency END AS original_currency
FROM sound s
