-- uses: broker_positions
WITH newest AS (
    SELECT fetch_id
    FROM broker_payloads
    WHERE positions IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY owner_id, date, source ORDER BY fetched_at DESC, fetch_id DESC)
), last_sightings AS (
    SELECT *
    FROM broker_positions
    WHERE held AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY owner_id, date, source, product_id ORDER BY fetched_at DESC, fetch_id DESC, position DESC
    )
)
SELECT owner_id, date, source, product_id, fetch_id AS last_fetch_id, trunc(quantity)::BIGINT AS amount
FROM last_sightings ANTI JOIN newest USING (fetch_id)
