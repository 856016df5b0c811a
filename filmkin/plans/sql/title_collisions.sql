SELECT title, count(DISTINCT id) AS n_movies, count(DISTINCT movie_id) AS n_credits,
       count(*) AS n_pairs, count(*) FILTER (id <> movie_id) AS n_mixed
FROM (SELECT DISTINCT title, id, movie_id FROM movies JOIN credits USING (title))
GROUP BY title
HAVING n_mixed > 0
