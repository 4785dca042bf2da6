SELECT feed_offset, label AS destination, id AS record_key, create_time, amount, is_blocked
FROM finance_messages
WHERE id IS NOT NULL
UNION ALL
SELECT feed_offset,
       CASE WHEN NOT coalesce(json_type(doc) = 'OBJECT', false) THEN 'bad_json'
            WHEN label IS NULL THEN 'unknown_label' ELSE 'no_key' END,
       NULL, NULL, NULL, NULL
FROM finance_messages
WHERE id IS NULL
