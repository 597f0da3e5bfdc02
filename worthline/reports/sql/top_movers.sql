-- uses: holdings
WITH lines AS (
    SELECT owner_id, category, source, name, date, round(sum(exact), 2) AS total FROM holdings GROUP BY ALL
), day_before AS (
    SELECT owner_id, category, source, name, date + 1 AS date, total AS before FROM lines
)
SELECT owner_id, date,
       row_number() OVER (PARTITION BY owner_id, date ORDER BY abs(total - before) DESC, category, source, name)::INT
           AS position,
       category, source, name, total::DOUBLE AS line_value, (total - before)::DOUBLE AS change
FROM lines JOIN day_before USING (owner_id, category, source, name, date)
WHERE total <> before
QUALIFY position <= 3
