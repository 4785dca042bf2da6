WITH transfers AS (
    SELECT src, dst FROM finance_edges WHERE label = 'AccountTransferAccount' AND src != dst
), links AS (
    SELECT src, dst FROM transfers UNION SELECT dst, src FROM transfers
), wedges AS (
    SELECT x.src, y.dst, count(*) AS common FROM links x JOIN links y ON y.src = x.dst AND y.dst != x.src GROUP BY ALL
), counts AS (
    SELECT src AS account_id, count(linked) AS partners,
           (coalesce(sum(common) FILTER (linked), 0) // 2)::BIGINT AS triangles,
           coalesce(sum(common * (common - 1) // 2), 0)::BIGINT AS squares
    FROM (SELECT *, true AS linked FROM links) FULL JOIN wedges USING (src, dst)
    GROUP BY ALL
)
SELECT *, 2 * triangles / greatest(partners * (partners - 1), 1) AS clustering FROM counts
