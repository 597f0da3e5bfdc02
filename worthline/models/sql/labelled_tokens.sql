-- uses: wallet_coins
-- The columns of spam_token_model that do not depend on the fitted model.
SELECT *, CASE WHEN label IS NULL THEN 'unlabelled' WHEN md5(name)[1] <= '3' THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT symbol, element ->> '$.name' AS name,
           2 * count_if(spam) >= nullif(count(element ->> '$.possible_spam'), 0) AS label
    FROM wallet_coins
    WHERE kind = 'evm' AND symbol IS NOT NULL AND name IS NOT NULL
    GROUP BY symbol, name
)
