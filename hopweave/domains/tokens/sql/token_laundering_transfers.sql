WITH RECURSIVE feeding AS (
    SELECT * FROM timed_token_edges WHERE to_address = '0xc011ec70c011ec70c011ec70c011ec70c011ec70'
    UNION
    SELECT earlier.*
    FROM feeding f JOIN timed_token_edges earlier ON earlier.to_address = f.from_address AND earlier.sent_at < f.sent_at
)
SELECT * FROM feeding WHERE transfer_id IN (SELECT transfer_id FROM tainted_transfers)
