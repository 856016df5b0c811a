SELECT DISTINCT movie_id, names[1] AS name
FROM credits LEFT JOIN ${name_lists} ON column_name = 'crew' AND source_id = movie_id
