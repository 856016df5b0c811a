-- A link from each query to the other rows of its combined list that score above 0.
SELECT * FROM ${materialize_neighbors}
WHERE similarity > 0 AND (id, movie_id) <> (query_id, query_movie_id)
