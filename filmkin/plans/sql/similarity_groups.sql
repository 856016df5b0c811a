WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ${cosine_all_pairs}),
connected(id, movie_id, other_id, other_movie_id) AS (
    SELECT id, movie_id, id, movie_id FROM ${catalog}
    UNION
    SELECT c.id, c.movie_id, l.id, l.movie_id
    FROM connected c JOIN links l ON l.query_id = c.other_id AND l.query_movie_id = c.other_movie_id
)
SELECT id, movie_id, min(other_id) AS group_id,
       first(other_movie_id ORDER BY other_id, other_movie_id) AS group_movie_id,
       count(*) AS group_size
FROM connected
GROUP BY ALL
