WITH RECURSIVE links (a, b) AS (
    SELECT from_user_id, to_user_id FROM pay_shared_card_transfers
    UNION SELECT to_user_id, from_user_id FROM pay_shared_card_transfers
), reached (origin, user_id) AS (
    SELECT user_id, user_id FROM pay_users
    UNION SELECT origin, b FROM reached JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
