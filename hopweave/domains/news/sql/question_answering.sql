WITH facts AS (
    SELECT DISTINCT outlet, entity_key, target_key, {'url': url, 'fact': fact} AS source,
           list_sort(list_distinct(regexp_extract_all(lower(fact), '[\pL\pM\pN]+'))) AS words
    FROM current_extractions JOIN current_articles USING (url)
    WHERE label IS NOT NULL AND fact IS NOT NULL
), weights AS (
    SELECT word, round(1000 * ln(1 + (SELECT count(*) FROM facts) / count(*)))::BIGINT AS weight
    FROM (SELECT unnest(words) AS word FROM facts)
    GROUP BY word
), relevant AS (
    SELECT question_id, regexp_extract_all(lower(question), '[\pL\pM\pN]+') AS asked, outlet_a, outlet_b, source, words,
           unnest([entity_key, target_key]) AS src, unnest([target_key, entity_key]) AS dst
    FROM csv_qa_questions JOIN facts ON outlet IN (outlet_a, outlet_b)
), steps AS (
    SELECT question_id, asked, src, dst, source,
           list_filter(list_intersect(words, asked),
                  lambda word: NOT list_contains(regexp_extract_all(src || ' ' || dst, '[\pL\pM\pN]+'), word)) AS words
    FROM relevant
    WHERE src != dst
), first_steps AS (
    SELECT * FROM steps
    WHERE len(words) > 0
      AND contains(' ' || array_to_string(asked, ' ') || ' ', ' ' || src || ' ')
), second_steps AS (
    SELECT a.question_id, [a.src, a.dst, b.dst] AS via, a.source AS first_source, a.words AS first_words, b.source,
           list_filter(b.words, lambda word: NOT list_contains(a.words, word)) AS new_words
    FROM first_steps a JOIN steps b ON b.question_id = a.question_id AND b.src = a.dst AND b.dst != a.src
    WHERE NOT list_has_all(a.words, b.words)
), covers AS (
    SELECT question_id, [src, dst] AS via, source, unnest(words) AS word FROM first_steps
    UNION ALL
    SELECT question_id, via, first_source, unnest(first_words) FROM second_steps
    UNION ALL
    SELECT question_id, via, source, unnest(new_words) FROM second_steps
    UNION ALL
    SELECT question_id, [src], source, unnest(list_intersect(words, asked)) FROM relevant
    WHERE EXISTS (SELECT 1 FROM outlet_mentions WHERE outlet = outlet_a AND entity_key = src)
      AND EXISTS (SELECT 1 FROM outlet_mentions WHERE outlet = outlet_b AND entity_key = src)
), winners AS (
    SELECT question_id, via[-1] AS answer, (len(via) - 1)::INTEGER AS hops, sum(weight)::BIGINT AS support,
           list(source.fact) AS sentences, list(source.url) AS urls
    FROM (SELECT question_id, via, word, min(source) AS source FROM covers GROUP BY ALL) JOIN weights USING (word)
    GROUP BY question_id, via
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY hops = 0, support DESC, hops, answer, via) = 1
)
SELECT question_id, answer, answer IS NULL AS abstain, coalesce(support, 0) AS support, hops,
       coalesce(list_sort(list_distinct(sentences)), []) AS evidence,
       coalesce(list_sort(list_distinct(urls)), []) AS citations, markers
FROM question_evidence LEFT JOIN winners USING (question_id)
