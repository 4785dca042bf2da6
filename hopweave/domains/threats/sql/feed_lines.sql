-- The trimmed lines of the plain-text feeds.
SELECT kind, subject, file_id, fetched_at, trim(unnest(string_split(body, E'\n')), E' \t\r\n') AS line
FROM intel_files
WHERE kind IN ('ip_feed', 'domain_feed') AND subject IS NOT NULL
