WITH files AS (
    SELECT file_id, fetched_at, list_transform(
        list_filter(regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(string_split(line, ','), lambda cell: trim(cell, ' '))
    ) AS lines
    FROM rate_files
), lines AS (
    SELECT file_id, fetched_at, lines[1] AS header, unnest(lines) AS cells, generate_subscripts(lines, 1) AS line
    FROM files WHERE lines[1][1] = 'Date'
), cells AS (
    SELECT file_id, fetched_at, line, try_cast(cells[1] AS DATE) AS rate_date, unnest(header) AS currency,
           unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM lines WHERE len(cells) = len(header) AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND year(rate_date) > 0
), winners AS (
    SELECT currency, rate_date, count(*) AS readings,
           last(cell ORDER BY fetched_at, file_id, line, place)::DOUBLE AS offered,
           last(file_id ORDER BY fetched_at, file_id) AS file_id
    FROM cells
    WHERE currency NOT IN ('', 'EUR') AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND try_cast(cell AS DOUBLE) > 0 AND isfinite(try_cast(cell AS DOUBLE))
    GROUP BY currency, rate_date
)
SELECT currency, rate_date, coalesce(offered, stored.rate) AS rate,
       CASE WHEN stored.currency IS NULL THEN 'inserted'
            WHEN offered IS NULL OR offered = stored.rate THEN 'kept' ELSE 'updated' END AS action,
       file_id, coalesce(readings, 0) AS readings
FROM fx_rates stored FULL JOIN winners USING (currency, rate_date)
