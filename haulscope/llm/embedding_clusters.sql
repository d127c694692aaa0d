WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), seeds AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id))::INTEGER - 1 AS cluster, vector
    FROM vectors
    QUALIFY cluster < 16
), centroids (round, cluster, centroid) AS (
    SELECT 0, cluster, vector FROM seeds
    UNION ALL (
        WITH nearest AS (
            SELECT vector, cluster
            FROM vectors, centroids
            QUALIFY row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)]),
                         cluster) = 1
        ), sums AS (
            SELECT cluster, place, sum(vector[place]) AS total, count(*) AS size
            FROM nearest, range(1, 65) AS places (place)
            GROUP BY ALL
        ), means AS (
            -- Integer division rounds towards zero, so a negative remainder takes one off.
            SELECT cluster,
                   list((total // size - (total % size < 0)::INTEGER)::BIGINT ORDER BY place) AS mean
            FROM sums
            GROUP BY cluster
        )
        SELECT round + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (cluster)
        WHERE round < 3
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)]) AS distance
    FROM vectors, centroids
    WHERE round = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
