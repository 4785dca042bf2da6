-- Lloyd's rounds, with every vector compared with every centroid.
WITH RECURSIVE kept AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len(point) = 64
), components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, unnest(point) AS x FROM kept
), firsts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster
    FROM kept QUALIFY cluster < 8
), centroids (moves, cluster, axis, c) AS (
    SELECT 0, cluster, axis, x FROM firsts JOIN components USING (vec_id)
    UNION ALL
    SELECT moves + 1, cluster, axis, coalesce(mean, c)
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN (
            SELECT vec_id, cluster FROM components JOIN centroids USING (axis) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - c) * (x - c)), cluster) = 1
        ) USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, axis)
    WHERE moves < 10
), assigned AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids USING (axis) WHERE moves = 10 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids WHERE moves = 10 GROUP BY ALL
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
