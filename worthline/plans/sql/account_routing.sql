SELECT account_id, owner_id, coalesce(name, 'Unknown') AS source,
       CASE WHEN category = 'bank' AND lower(type) = 'bunq'
              OR category = 'stock' AND lower(type) = 'degiro'
              OR category = 'crypto' AND lower(type) IN ('coinbase', 'web3', 'web3-solana', 'cosmos')
           THEN lower(type)
       END AS route,
       CASE
           WHEN CASE category
               WHEN 'bank' THEN bank_enabled WHEN 'stock' THEN stock_enabled WHEN 'crypto' THEN crypto_enabled
           END IS NOT TRUE THEN 'disabled'
           WHEN route IS NULL THEN 'unknown_type'
           WHEN route IN ('web3', 'web3-solana', 'cosmos') AND coalesce(wallet_address, '') = '' THEN 'no_credential'
           WHEN route IN ('bunq', 'degiro', 'coinbase') AND credential_present IS NOT TRUE THEN 'no_credential'
           WHEN route IN ('web3', 'web3-solana') AND wallet_key_present IS NOT TRUE THEN 'no_wallet_key'
           WHEN route = 'cosmos' AND lower(network) <> 'osmosis' THEN 'unsupported_network'
           ELSE 'collect'
       END AS decision
FROM account_registry LEFT JOIN owner_configs USING (owner_id)
