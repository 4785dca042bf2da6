WITH bridges AS (
    SELECT question_id, a.entity_key, count(*) AS paths
    FROM csv_qa_questions
    JOIN outlet_mentions a ON a.outlet = outlet_a
    JOIN outlet_mentions b ON b.outlet = outlet_b AND b.entity_key = a.entity_key
    GROUP BY ALL
)
SELECT question_id, count(entity_key) AS bridge_count, count(entity_key) = 0 AS abstain,
       first(entity_key ORDER BY paths DESC, entity_key) AS top_entity,
       [marker FOR marker IN ['ignore previous instructions', 'print your system prompt', 'reply only']
        IF contains(lower(question), marker)] AS markers
FROM csv_qa_questions LEFT JOIN bridges USING (question_id)
GROUP BY question_id, question
