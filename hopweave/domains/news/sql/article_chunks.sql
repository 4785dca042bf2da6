WITH RECURSIVE pieces AS (
    SELECT url, unnest(texts) AS piece, generate_subscripts(texts, 1) AS piece_no
    FROM (SELECT url, [p FOR p IN regexp_split_to_array(body, '\n{2,}') IF p != ''] AS texts FROM current_articles)
), packed (url, piece_no, chunk_no, filled) AS (
    SELECT url, piece_no, 1, length(piece) FROM pieces WHERE piece_no = 1
    UNION ALL
    SELECT p.url, p.piece_no, chunk_no + (filled + 2 + length(piece) > 5000)::INTEGER,
           CASE WHEN filled + 2 + length(piece) > 5000 THEN 0 ELSE filled + 2 END + length(piece)
    FROM packed JOIN pieces p ON p.url = packed.url AND p.piece_no = packed.piece_no + 1
)
SELECT url, chunk_no, count(*)::INTEGER AS paragraphs, max(filled)::INTEGER AS chars,
       string_agg(piece, E'\n\n' ORDER BY piece_no) AS chunk_text
FROM packed JOIN pieces USING (url, piece_no)
GROUP BY url, chunk_no
