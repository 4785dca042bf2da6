WITH accounts AS (
    SELECT account_id, count(*) FILTER (mfa_authenticated) AS mfa_sessions,
           count(*) FILTER (NOT mfa_authenticated) AS plain_sessions
    FROM (SELECT DISTINCT account_id FROM audit_records WHERE account_id != '')
    LEFT JOIN audit_sessions USING (account_id)
    GROUP BY ALL
), touched AS (
    SELECT p.* FROM audit_resource_paths p JOIN audit_sessions USING (session_id) WHERE NOT mfa_authenticated
)
SELECT account_id, resource_type, mfa_sessions, plain_sessions, count(event_id) AS touches,
       count(DISTINCT resource_name) AS resources
FROM accounts LEFT JOIN touched USING (account_id)
GROUP BY ALL
