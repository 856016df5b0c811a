-- The cosine of every ordered pair of catalog rows under features(id, movie_id, term, weight).
WITH films AS MATERIALIZED (SELECT id, movie_id, title FROM ${catalog}),
units AS MATERIALIZED (
    SELECT id, movie_id, term,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY id, movie_id)) AS weight
    FROM features
    WHERE weight > 0
), products AS (
    SELECT q.id AS query_id, q.movie_id AS query_movie_id, r.id, r.movie_id,
           sum(q.weight * r.weight) AS cosine
    FROM units q JOIN units r USING (term)
    GROUP BY ALL
)
SELECT * EXCLUDE (cosine), coalesce(cosine, 0) AS similarity
FROM (SELECT * FROM films AS q(query_id, query_movie_id, query_title), films)
LEFT JOIN products USING (query_id, query_movie_id, id, movie_id)
