SELECT rank, id, movie_id, title, similarity
FROM ${materialize_plot_neighbors} NATURAL JOIN ${first_rows} NATURAL JOIN ${catalog}
WHERE query_title = 'The Orvane Lantern'
