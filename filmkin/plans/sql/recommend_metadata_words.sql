SELECT query_title, rank, id, movie_id, title, similarity
FROM ${materialize_metadata_neighbors} NATURAL JOIN ${first_rows} NATURAL JOIN ${catalog}
WHERE query_title IN ('The Orvane Lantern', 'Twin Quessel')
