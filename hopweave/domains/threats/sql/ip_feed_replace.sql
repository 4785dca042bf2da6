WITH newest AS (
    SELECT subject, max(file_id) AS newest_id, arg_max(fetched_at, file_id) AS newest_at
    FROM intel_files
    WHERE kind = 'ip_feed' AND body IS NOT NULL
    GROUP BY subject
)
SELECT subject AS feed, line AS indicator, bool_or(file_id = newest_id) AS is_active,
       CASE WHEN is_active THEN '' ELSE 'Expired' END AS title,
       CASE WHEN NOT is_active THEN newest_at END AS expiration,
       arg_min(fetched_at, file_id) AS added_at
FROM feed_lines JOIN newest USING (subject)
WHERE kind = 'ip_feed' AND len(string_split(line, '.')) = 4
  AND len([part FOR part IN string_split(line, '.') IF TRY_CAST(part AS UTINYINT)::VARCHAR = part]) = 4
GROUP BY subject, line, newest_at
