-- The hashed plot list of every catalog title.
SELECT query_title,
       row_number() OVER (PARTITION BY query_title
                          ORDER BY round(similarity, 6) DESC, id, movie_id) AS rank,
       id, movie_id, title, similarity
FROM ${plot_hashed_cosines} NATURAL JOIN ${first_rows}
WHERE title <> query_title
QUALIFY rank <= 10
