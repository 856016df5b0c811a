WITH RECURSIVE films AS MATERIALIZED (SELECT id, movie_id, title FROM ${catalog}),
origin AS (
    SELECT id, movie_id FROM films WHERE title = 'The Orvane Lantern' ORDER BY ALL LIMIT 1
), onward AS MATERIALIZED (
    SELECT query_id, query_movie_id, id, movie_id,
           0.85 * similarity / sum(similarity) OVER (PARTITION BY query_id, query_movie_id) AS chance
    FROM ${list_links}
), moves AS MATERIALIZED (
    SELECT * FROM onward
    UNION ALL
    SELECT f.id, f.movie_id, o.id, o.movie_id,
           if(EXISTS (FROM onward WHERE query_id = f.id AND query_movie_id = f.movie_id), 0.15, 1)
    FROM films f, origin o
), walk(step, id, movie_id, score) AS (
    SELECT 0, id, movie_id, 1::DOUBLE FROM origin
    UNION ALL
    SELECT step + 1, m.id, m.movie_id, sum(score * chance)
    FROM walk w JOIN moves m ON m.query_id = w.id AND m.query_movie_id = w.movie_id
    WHERE step < 20
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, id, movie_id) AS rank,
       id, movie_id, title, score
FROM walk NATURAL JOIN films
WHERE step = 20 AND score > 0 AND title <> 'The Orvane Lantern'
QUALIFY rank <= 50
