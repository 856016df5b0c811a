SELECT row_number() OVER (ORDER BY round(similarity, 6) DESC, id, movie_id) AS rank,
       id, movie_id, title, similarity
FROM ${plot_smooth_cosines} NATURAL JOIN ${first_rows}
WHERE query_title = 'The Orvane Lantern' AND (id, movie_id) <> (query_id, query_movie_id)
QUALIFY rank <= 10
