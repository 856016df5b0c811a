WITH films AS MATERIALIZED ${catalog}
SELECT 'movies' AS source, id AS source_id, title,
       CASE WHEN title || overview || genres || keywords IS NULL THEN 'null_field'
            WHEN title IN (SELECT title FROM credits) THEN 'partner_incomplete'
            ELSE 'no_title_match' END AS reason
FROM movies ANTI JOIN films USING (id)
UNION
SELECT 'credits', movie_id, title,
       CASE WHEN title || cast_list || crew IS NULL THEN 'null_field'
            WHEN title IN (SELECT title FROM movies) THEN 'partner_incomplete'
            ELSE 'no_title_match' END
FROM credits ANTI JOIN films USING (movie_id)
