SELECT query_id, query_movie_id, rank, id, movie_id, title, genres, directors, similarity
FROM ${materialize_neighbors} NATURAL JOIN ${catalog_build}
