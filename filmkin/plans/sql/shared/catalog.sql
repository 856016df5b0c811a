-- Complete movies paired with the complete credits of their title, with lists of names.
WITH lists AS MATERIALIZED ${name_lists}
SELECT m.id, c.movie_id, m.title, m.overview,
       g.names AS genres, k.names AS keywords, a.names AS cast_names, d.names AS directors
FROM (SELECT DISTINCT id, title, overview FROM movies WHERE overview IS NOT NULL) m
JOIN (SELECT DISTINCT movie_id, title FROM credits) c ON c.title = m.title
JOIN lists g ON g.column_name = 'genres' AND g.source_id = m.id
JOIN lists k ON k.column_name = 'keywords' AND k.source_id = m.id
JOIN lists a ON a.column_name = 'cast_list' AND a.source_id = c.movie_id
JOIN lists d ON d.column_name = 'crew' AND d.source_id = c.movie_id
