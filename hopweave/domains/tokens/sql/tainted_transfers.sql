-- The controller's transfers and all that follow one of them in time order, with the length of the shortest chain.
WITH RECURSIVE carried (transfer_id, to_address, sent_at, hops) USING KEY (transfer_id) AS (
    SELECT transfer_id, to_address, sent_at, 1 FROM timed_token_edges
    WHERE from_address = '0xc0de0001c0de0001c0de0001c0de0001c0de0001'
    UNION ALL
    SELECT DISTINCT later.transfer_id, later.to_address, later.sent_at, c.hops + 1
    FROM carried c JOIN timed_token_edges later ON later.from_address = c.to_address AND later.sent_at > c.sent_at
    ANTI JOIN recurring.carried known ON known.transfer_id = later.transfer_id
)
SELECT * FROM carried
