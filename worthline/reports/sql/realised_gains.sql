WITH sound AS (
    SELECT * FROM (SELECT DISTINCT * FROM stock_snapshots WHERE source IS NOT NULL)
    QUALIFY NOT bool_or(name IS NULL OR original_currency IS NULL OR current_value IS NULL OR coalesce(amount, 0) <= 0)
        OVER (PARTITION BY owner_id, source, date)
), every_day AS (
    SELECT owner_id, source, name, original_currency, date, coalesce(sum(amount), 0)::BIGINT AS held,
           max(current_value) AS price, max(purchase_value) AS paid
    FROM (SELECT DISTINCT owner_id, source, name, original_currency FROM sound)
    JOIN (SELECT DISTINCT owner_id, source, date FROM sound) USING (owner_id, source)
    LEFT JOIN sound USING (owner_id, source, name, original_currency, date)
    GROUP BY ALL
), changes AS (
    SELECT owner_id, source, name, original_currency, date, held - lag(held, 1, 0) OVER along AS change,
           coalesce(if(row_number() OVER along = 1, paid, NULL), price, lag(price) OVER along)::DECIMAL(24, 10) AS price
    FROM every_day WINDOW along AS (PARTITION BY owner_id, source, name, original_currency ORDER BY date)
), trades AS (
    SELECT *, sum(abs(change)) OVER (
        PARTITION BY owner_id, source, name, original_currency, change > 0 ORDER BY date
    )::BIGINT AS last
    FROM changes WHERE change <> 0
)
SELECT owner_id, source, name, original_currency, sale.date AS sale_date, lot.date AS lot_date,
       least(lot.last, sale.last) - greatest(lot.last - lot.change, sale.last + sale.change) AS shares,
       round(shares * lot.price, 4)::DOUBLE AS cost, round(shares * sale.price, 4)::DOUBLE AS proceeds,
       round(shares * (sale.price - lot.price), 4)::DOUBLE AS gain
FROM trades sale JOIN trades lot USING (owner_id, source, name, original_currency)
WHERE sale.change < 0 AND lot.change > 0 AND shares > 0
