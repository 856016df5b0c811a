WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), cosines AS (
    SELECT q.vec_id AS query_id, r.vec_id,
           coalesce(list_dot_product(q.v, r.v)
                    / nullif(sqrt(list_dot_product(q.v, q.v) * list_dot_product(r.v, r.v)), 0),
                    0) AS similarity
    FROM usable q JOIN usable r ON q.vec_id <> r.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, vec_id) AS rank,
       vec_id, similarity
FROM cosines
QUALIFY rank <= 10
