-- Every non-null JSON cell of the inputs once, with its entries; they are null if it is no array.
WITH cells AS (
    SELECT 'genres' AS column_name, id AS source_id, genres AS cell FROM movies
    UNION SELECT 'keywords', id, keywords FROM movies
    UNION SELECT 'cast_list', movie_id, cast_list FROM credits
    UNION SELECT 'crew', movie_id, crew FROM credits
)
SELECT column_name, source_id,
       CASE WHEN json_valid(cell) AND regexp_matches(cell, '^\s*\[')
            THEN json_extract(cell, '$[*]') END AS entries
FROM cells
WHERE cell IS NOT NULL
