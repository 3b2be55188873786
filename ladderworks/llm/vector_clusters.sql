WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding IF isfinite(x)] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(vector) = 64
), centroids AS (
    (SELECT 0 AS step, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, vector AS centroid
     FROM vectors QUALIFY cluster < 16)
    UNION ALL
    SELECT step + 1, cluster, coalesce(moved, centroid) FROM centroids LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS moved FROM (
            SELECT cluster, axis, floor(sum(vector[axis]) / count(*)) AS mean FROM (
                SELECT vector, cluster FROM vectors, centroids
                QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY list_distance(vector, centroid), cluster) = 1
            ), range(1, 65) AS axes(axis) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster) WHERE step < 3
), members AS (
    SELECT vec_id, cluster, centroid::BIGINT[] AS final, round(list_distance(vector, centroid) ^ 2)::BIGINT AS distance
    FROM vectors, centroids WHERE step = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(final, ',')) AS centroid_sha256
FROM members
