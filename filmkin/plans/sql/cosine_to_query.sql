SELECT id, movie_id, title, similarity
FROM ${plot_hashed_cosines} NATURAL JOIN ${first_rows}
WHERE query_title = 'The Orvane Lantern'
