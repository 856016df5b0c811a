SELECT row_number() OVER (ORDER BY round(similarity, 6) DESC, id, movie_id) - 1 AS rank,
       id, movie_id, title, similarity
FROM ${combined_cosines} NATURAL JOIN ${first_rows}
WHERE query_title = 'The Orvane Lantern'
QUALIFY rank BETWEEN 11 AND 20
