-- Every qualifying pair, by brute force. The job may overlook a few of those that are not equal.
WITH portfolios AS (
    SELECT *, count(*) OVER (PARTITION BY owner_id) AS names
    FROM (SELECT DISTINCT owner_id, name FROM stock_snapshots QUALIFY date = max(date) OVER (PARTITION BY owner_id))
    WHERE name IS NOT NULL
    QUALIFY names >= 5
)
SELECT a.owner_id AS owner_a, b.owner_id AS owner_b, count(*) AS shared_names,
       shared_names / (a.names + b.names - shared_names) AS similarity
FROM portfolios a JOIN portfolios b ON a.name = b.name AND a.owner_id < b.owner_id
GROUP BY a.owner_id, b.owner_id, a.names, b.names
HAVING similarity >= 0.6
