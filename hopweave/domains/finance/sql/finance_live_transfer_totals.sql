WITH transfers AS (
    SELECT src, dst, amount FROM finance_records
    WHERE label = 'AccountTransferAccount' AND create_time >= '2022-01-01' AND create_time < '2024-01-01'
), sent AS (
    SELECT src AS id, count(*) AS n, sum(amount) AS total, max(amount) AS largest FROM transfers GROUP BY src
), received AS (
    SELECT dst AS id, count(*) AS n, sum(amount) AS total, max(amount) AS largest FROM transfers GROUP BY dst
)
SELECT id AS account_id,
       coalesce(s.n, 0) AS out_count, coalesce(s.total, 0)::DOUBLE AS out_sum,
       coalesce(s.largest, -1)::DOUBLE AS out_max,
       coalesce(r.n, 0) AS in_count, coalesce(r.total, 0)::DOUBLE AS in_sum,
       coalesce(r.largest, -1)::DOUBLE AS in_max
FROM finance_records LEFT JOIN sent s USING (id) LEFT JOIN received r USING (id)
WHERE label = 'Account'
