-- The capped metadata list of every catalog title, shared by all rows with that title.
SELECT query_title,
       row_number() OVER (
           PARTITION BY query_title
           ORDER BY round(similarity, 6) DESC, id, movie_id, query_id, query_movie_id) AS rank,
       query_id, query_movie_id, id, movie_id, title, similarity
FROM ${metadata_capped_cosines}
WHERE title <> query_title
QUALIFY rank <= 10
