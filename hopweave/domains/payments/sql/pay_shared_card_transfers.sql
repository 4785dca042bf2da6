WITH held AS (SELECT user_id, unnest(cards).card_id AS card_id FROM pay_users)
SELECT from_user_id, to_user_id, row_number() OVER (ORDER BY from_user_id, to_user_id) AS pair_id,
       count(DISTINCT sender.card_id) AS shared_cards
FROM pay_transfers
JOIN held sender ON sender.user_id = from_user_id
JOIN held receiver ON receiver.user_id = to_user_id AND receiver.card_id = sender.card_id
GROUP BY from_user_id, to_user_id
