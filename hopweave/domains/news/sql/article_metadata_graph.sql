WITH numbered AS (
    SELECT *, printf('article_%05d', row_number() OVER (ORDER BY first_fetch_id) - 1) AS doc_id FROM current_articles
), links AS (
    SELECT doc_id, url, published_at, unnest(['PUBLISHED_BY', 'WRITTEN_BY', 'IN_CATEGORY']) AS edge_label,
           unnest(['Source', 'Author', 'Category']) AS label,
           trim(unnest([outlet, author, category]), E' \t\r\n') AS name
    FROM numbered
)
SELECT doc_id, edge_label, label || '[' || name || ']' AS target_id, url, published_at FROM links WHERE name != ''
