-- One row per fetch and position, with the last entry of each name as a typed column.
WITH listed AS (
    SELECT fetch_id, owner_id, account_id, source, date, fetched_at,
           unnest(positions) AS element, generate_subscripts(positions, 1)::INT AS position
    FROM (SELECT DISTINCT * FROM broker_payloads)
), entries AS (
    SELECT fetch_id, position, entry.name AS name, entry.value AS text,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               THEN try_cast(text AS DOUBLE)
           END AS number
    FROM (SELECT *, unnest(element.value) AS entry, generate_subscripts(element.value, 1) AS place FROM listed)
    QUALIFY place = max(place) OVER (PARTITION BY fetch_id, position, entry.name)
), typed AS (
    SELECT fetch_id, position,
           max(text) FILTER (name = 'positionType') AS position_type,
           max(number) FILTER (name = 'size') AS quantity,
           max(number) FILTER (name = 'price') AS price,
           max(number) FILTER (name = 'breakEvenPrice') AS break_even_price,
           max(number) FILTER (name = 'value') AS reported_value,
           list(name ORDER BY name)
               FILTER (name NOT IN ('positionType', 'size', 'price', 'breakEvenPrice', 'value')) AS other_names
    FROM entries
    GROUP BY ALL
)
SELECT *, element.id AS product_id, coalesce(position_type = 'PRODUCT' AND trunc(quantity) > 0, false) AS held
FROM listed LEFT JOIN typed USING (fetch_id, position)
