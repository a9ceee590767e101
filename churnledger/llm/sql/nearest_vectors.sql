WITH vectors AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        asking.vec_id AS query_id,
        offered.vec_id,
        coalesce(list_sum([w[1] * w[2] FOR w IN list_zip(asking.weights, offered.weights)]), 0)
            AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    CAST(score AS BIGINT) AS score
FROM scores
QUALIFY rank <= 5
