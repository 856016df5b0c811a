SELECT request_id, rank, id, movie_id, similarity
FROM (SELECT DISTINCT request_id, title AS query_title FROM title_requests)
NATURAL JOIN ${first_rows}
NATURAL JOIN ${materialize_neighbors}
