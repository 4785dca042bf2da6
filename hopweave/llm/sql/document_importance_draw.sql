-- DuckDB has no CRC-32, so it is computed bit by bit; 3988292384 is its polynomial, reflected.
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), split AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), features AS MATERIALIZED (
    SELECT doc_id, is_target, unnest([word, word || ' ' || following_word]) AS feature
    FROM (SELECT doc_id, is_target, unnest(words) AS word, unnest(words[2:]) AS following_word FROM split)
), spelled AS (
    SELECT DISTINCT feature, encode(feature)::BIT AS bits FROM features WHERE feature IS NOT NULL
), buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(place, 7)::INTEGER) FOR place IN range(bit_length(bits))],
        lambda crc, digit: xor(crc >> 1, 3988292384 * (xor(crc, digit) & 1)))) % 10000 AS bucket
    FROM spelled
), hashed AS MATERIALIZED (
    SELECT doc_id, is_target, bucket FROM features JOIN buckets USING (feature)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(NOT is_target) AS s, count_if(is_target) AS t FROM hashed GROUP BY ALL)
), weights AS (
    SELECT doc_id, count(*) AS features, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM hashed JOIN gains USING (bucket) WHERE NOT is_target GROUP BY ALL
), scored AS (
    SELECT doc_id, len(words) >= 20 AS eligible, coalesce(features, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           (('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM split LEFT JOIN weights USING (doc_id) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id) AS place,
           25 * count_if(eligible) OVER () // 100 AS quota
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= quota THEN place END AS rank FROM placed
