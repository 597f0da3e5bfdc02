-- Every price answer once. `name` is filled for hits only.
SELECT symbol, currency, quoted_at, document IS NOT NULL AS readable,
       json_extract_string(document, '/data/' || symbol || '/name') AS name,
       CASE WHEN name IS NOT NULL
           THEN json_extract_string(document, '/data/' || symbol || '/quote/' || currency || '/price')::DOUBLE
       END AS price
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM coin_quotes)
