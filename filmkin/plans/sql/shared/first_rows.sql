-- The catalog row that each title stands for.
SELECT title AS query_title, id AS query_id, movie_id AS query_movie_id
FROM ${catalog}
QUALIFY row_number() OVER (PARTITION BY title ORDER BY id, movie_id) = 1
