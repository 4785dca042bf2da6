-- Every message, with its label and key if it has them.
WITH parsed AS (
    SELECT feed_offset, phase, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM finance_feed
), labelled AS (
    SELECT *, doc ->> (lower(label) || 'Id') AS key_text
    FROM parsed LEFT JOIN finance_labels ON label = (doc ->> 'label')
)
SELECT *, CASE WHEN regexp_full_match(key_text, '-?\d+') THEN TRY_CAST(key_text AS BIGINT) END AS id,
       TRY_CAST(doc ->> source_field AS BIGINT) AS src, TRY_CAST(doc ->> target_field AS BIGINT) AS dst,
       TRY_CAST(doc ->> 'createTime' AS TIMESTAMPTZ) AS create_time, TRY_CAST(doc ->> 'amount' AS DOUBLE) AS amount,
       CASE lower(doc ->> 'isBlocked') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_blocked
FROM labelled
