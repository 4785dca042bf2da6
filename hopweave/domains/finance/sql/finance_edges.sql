-- The current edges whose ends both exist. `is_large` marks a million or more, moved within 2022.
SELECT e.label, e.id, e.src, e.dst, e.amount, e.create_time, TRY_CAST(e.doc ->> 'ratio' AS DOUBLE) AS ratio,
       e.amount >= 1000000 AND e.create_time > '2022-01-01' AND e.create_time < '2023-01-01' AS is_large
FROM finance_records e
JOIN finance_records s ON s.label = e.source_label AND s.id = e.src
JOIN finance_records t ON t.label = e.target_label AND t.id = e.dst
