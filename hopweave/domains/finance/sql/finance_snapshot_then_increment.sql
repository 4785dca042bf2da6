WITH staged AS (
    SELECT * FROM (
        SELECT 'snapshot' AS stage, * FROM finance_messages WHERE phase = 'snapshot'
        UNION ALL SELECT 'final', * FROM finance_messages
    )
    WHERE id IS NOT NULL
    QUALIFY feed_offset = max(feed_offset) OVER (PARTITION BY stage, label, id)
), elements AS (
    SELECT stage, label, is_blocked FROM staged WHERE source_field IS NULL
    UNION ALL
    SELECT e.stage, e.label, false
    FROM staged e
    JOIN staged s ON (s.stage, s.label, s.id) = (e.stage, e.source_label, e.src)
    JOIN staged t ON (t.stage, t.label, t.id) = (e.stage, e.target_label, e.dst)
)
SELECT label, CASE WHEN source_field IS NULL THEN 'vertex' ELSE 'edge' END AS kind,
       count(*) FILTER (stage = 'snapshot') AS snapshot_count, count(*) FILTER (stage = 'final') AS final_count,
       count(*) FILTER (stage = 'snapshot' AND is_blocked) AS snapshot_blocked,
       count(*) FILTER (stage = 'final' AND is_blocked) AS final_blocked
FROM finance_labels LEFT JOIN elements USING (label)
GROUP BY ALL
