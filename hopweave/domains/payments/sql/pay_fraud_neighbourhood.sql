WITH starts AS (
    SELECT user_id AS start FROM pay_users WHERE fraud_money_transfer = 1
), payments AS (
    SELECT DISTINCT transfer_id, from_user_id AS src, to_user_id AS dst FROM pay_transfers
    WHERE src IN (SELECT user_id FROM pay_users) AND dst IN (SELECT user_id FROM pay_users)
), walks AS (
    SELECT start, 'self' AS shape, start AS neighbour_id FROM starts
    UNION ALL
    SELECT start, 'out', dst FROM starts JOIN payments ON src = start
    UNION ALL
    SELECT start, 'in', src FROM starts JOIN payments ON dst = start
    UNION ALL
    SELECT start, 'out_out', b.dst FROM starts JOIN payments a ON a.src = start JOIN payments b ON b.src = a.dst
)
SELECT start AS user_id, shape, neighbour_id, count(*) AS walks, guid AS neighbour_guid,
       coalesce(fraud_money_transfer = 1, false) AS neighbour_confirmed
FROM walks JOIN pay_users ON pay_users.user_id = neighbour_id
GROUP BY ALL
