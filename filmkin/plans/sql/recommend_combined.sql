SELECT rank, id, movie_id, title, overview, genres, keywords, cast_names, directors, similarity
FROM ${materialize_neighbors} NATURAL JOIN ${first_rows} NATURAL JOIN ${catalog_build}
WHERE query_title = 'The Orvane Lantern'
