SELECT id, movie_id,
       row_number() OVER (PARTITION BY id, movie_id ORDER BY round(weight, 6) DESC, term) AS rank,
       term, weight
FROM ${tfidf_smooth}
QUALIFY rank <= 5
