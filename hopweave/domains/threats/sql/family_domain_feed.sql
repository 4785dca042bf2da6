SELECT DISTINCT subject || ' - Malware Domain Feed' AS pulse_name, line AS indicator, 'hostname' AS type,
       'Command and Control' AS title,
       first_value(fetched_at) OVER (PARTITION BY subject, line ORDER BY file_id) AS added_at,
       first_value(fetched_at) OVER (PARTITION BY subject ORDER BY file_id) AS pulse_created_at
FROM feed_lines
WHERE kind = 'domain_feed' AND line != ''
