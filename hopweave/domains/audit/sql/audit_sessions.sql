WITH sessions AS (
    SELECT session_id, identity_id, creation_date, mfa_authenticated, count(*) OVER (PARTITION BY session_id) AS records
    FROM audit_records
    WHERE session_id != ''
    QUALIFY seen = min(seen) OVER (PARTITION BY session_id)
), identities AS (
    SELECT identity_id, identity_type, principal_id, user_name, account_id
    FROM audit_records
    WHERE identity_id != ''
    QUALIFY seen = min(seen) OVER (PARTITION BY identity_id)
)
SELECT * FROM sessions LEFT JOIN identities USING (identity_id)
