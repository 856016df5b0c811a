SELECT query_title, rank, (rank - 1) // 5 + 1 AS grid_row, (rank - 1) % 5 + 1 AS grid_slot,
       id, movie_id, title, poster_url
FROM ${materialize_neighbors}
NATURAL JOIN ${first_rows}
NATURAL JOIN ${catalog}
NATURAL JOIN ${image_urls}
WHERE query_title IN (SELECT title FROM title_requests)
