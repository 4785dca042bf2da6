WITH log AS (
    SELECT file_id, doc ->> 'action' AS action, doc ->> 'object_type' AS object_type, doc ->> 'object_id' AS object_id,
           TRY_CAST(doc ->> 'created' AS TIMESTAMPTZ) AS created
    FROM readable_downloads
    WHERE kind = 'event' AND action IN ('subscribe', 'unsubscribe') AND created IS NOT NULL
)
SELECT pulse_id, author_name, coalesce(last(action ORDER BY created, log.file_id) = 'subscribe', true) AS stored,
       count(action) AS events, max(created) AS decided_at
FROM good_pulse_files
LEFT JOIN log ON (object_type = 'pulse' AND object_id = pulse_id)
              OR (object_type = 'user' AND lower(object_id) = lower(author_name))
WHERE is_current
GROUP BY pulse_id, author_name
