-- The data lines of all exports, split into unquoted fields.
SELECT line_id, folder, table_name,
       [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM csv_lines
WHERE line_no != 1
