WITH RECURSIVE links AS (
    SELECT user_pseudo_id, account_id
    FROM sign_ins
    WHERE user_pseudo_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
    HAVING last(consent ORDER BY signed_in_at, sign_in_id)
), reached AS (
    FROM links
    UNION
    SELECT reached.user_pseudo_id, onward.account_id
    FROM reached
    JOIN links AS sharer ON sharer.account_id = reached.account_id
    JOIN links AS onward ON onward.user_pseudo_id = sharer.user_pseudo_id
)
SELECT
    user_pseudo_id, min(account_id) AS customer_id,
    count(*) OVER (PARTITION BY min(account_id)) AS browsers, count(*) AS accounts
FROM reached
GROUP BY user_pseudo_id
