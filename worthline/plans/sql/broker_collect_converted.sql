-- uses: position_candidates, latest_rates
WITH gated AS (
    SELECT *, bool_or(currency <> 'EUR') OVER (PARTITION BY fetch_id) AS gate_open FROM position_candidates
), planned AS (
    SELECT gated.*, coalesce(preferred_currency, 'EUR') AS owner_currency, own.rate AS rate, owners.rate AS owner_rate,
           gate_open AND gated.currency <> owner_currency AS tried,
           tried AND own.rate IS NOT NULL AND owners.rate IS NOT NULL AS done
    FROM gated
    LEFT JOIN owner_configs USING (owner_id)
    LEFT JOIN latest_rates own ON own.currency = gated.currency
    LEFT JOIN latest_rates owners ON owners.currency = coalesce(preferred_currency, 'EUR')
), sound AS (
    SELECT * FROM planned
    QUALIFY NOT bool_or(done AND purchase_value + current_value + portfolio_value IS NULL) OVER (PARTITION BY fetch_id)
)
SELECT owner_id, date, source, name, symbol, amount,
       if(done, round_even(s.purchase_value / rate * owner_rate, 2), s.purchase_value) AS purchase_value,
       if(done, round_even(s.current_value / rate * owner_rate, 2), s.current_value) AS current_value,
       if(done, round_even(s.portfolio_value / rate * owner_rate, 2), s.portfolio_value) AS portfolio_value,
       if(done, owner_currency, s.currency) AS currency,
       if(tried, s.purchase_value, s.original_purchase_value) AS original_purchase_value,
       if(tried, s.current_value, s.original_current_value) AS original_current_value,
       if(tried, s.portfolio_value, s.original_portfolio_value) AS original_portfolio_value,
       if(tried, s.currency, s.original_currency) AS original_currency,
       gate_open, fetch_id
FROM sound s
QUALIFY 1 = row_number() OVER (
    PARTITION BY owner_id, date, source, name ORDER BY fetched_at DESC, fetch_id DESC, position DESC
)
