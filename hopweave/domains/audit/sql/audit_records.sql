-- One flat row per record; `seen` numbers them in order.
WITH listed AS (
    SELECT file_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS r FROM audit_logs
), parts AS (
    SELECT *, r ->> 'eventTime' AS time_text, r ->> '$.userIdentity.sessionContext.attributes.creationDate' AS created,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ' AS time_form
    FROM listed
    WHERE json_type(r) = 'OBJECT'
)
SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS seen,
       coalesce(r ->> 'eventID', '') AS event_id,
       CASE WHEN regexp_full_match(time_text, time_form) THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS event_time,
       coalesce(r ->> 'eventSource', '') AS event_source,
       coalesce(r ->> 'eventName', '') AS event_name,
       r ->> 'sourceIPAddress' AS source_ip,
       coalesce(r ->> 'userAgent', '') AS user_agent,
       r -> 'requestParameters' AS request,
       r -> 'responseElements' AS response,
       coalesce(r ->> '$.userIdentity.arn', '') AS identity_id,
       coalesce(r ->> '$.userIdentity.accountId', '') AS account_id,
       coalesce(r ->> '$.userIdentity.type', '') AS identity_type,
       coalesce(r ->> '$.userIdentity.principalId', '') AS principal_id,
       coalesce(r ->> '$.userIdentity.userName', '') AS user_name,
       CASE WHEN created != '' THEN identity_id || '_' || created ELSE '' END AS session_id,
       CASE WHEN regexp_full_match(created, time_form) THEN TRY_CAST(created AS TIMESTAMPTZ) END AS creation_date,
       coalesce(lower(r ->> '$.userIdentity.sessionContext.attributes.mfaAuthenticated') = 'true', false)
           AS mfa_authenticated
FROM parts
