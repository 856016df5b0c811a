-- For each query in cosines, the ten best rows after the very best.
SELECT query_id, query_movie_id,
       row_number() OVER (PARTITION BY query_id, query_movie_id
                          ORDER BY round(similarity, 6) DESC, id, movie_id) - 1 AS rank,
       id, movie_id, similarity
FROM cosines
QUALIFY rank BETWEEN 1 AND 10
