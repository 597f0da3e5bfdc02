-- uses: account_routing
WITH accounts AS (
    SELECT account_routing.*, chains, network
    FROM account_routing JOIN account_registry USING (account_id)
    WHERE decision = 'collect'
), kinds (route, kind, usual_network) AS (
    VALUES ('bunq', 'bank', NULL), ('degiro', 'broker', NULL), ('coinbase', 'exchange', NULL),
           ('web3-solana', 'solana', 'mainnet'), ('cosmos', 'cosmos', 'osmosis'), ('cosmos', 'pools', 'osmosis')
)
SELECT account_id, kind, 1 AS position, owner_id, source, NULL AS chain,
       CASE WHEN usual_network IS NOT NULL THEN coalesce(network, usual_network) END AS network
FROM accounts JOIN kinds USING (route)
UNION ALL
SELECT account_id, 'evm', place::INT, owner_id, source || ' ' || upper(chain), chain, NULL
FROM (SELECT *, unnest(chains) AS chain, generate_subscripts(chains, 1) AS place FROM accounts WHERE route = 'web3')
QUALIFY count(chain) OVER (PARTITION BY account_id ORDER BY place) = place
