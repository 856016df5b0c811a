WITH holders AS (
    SELECT *, replace(lower(name), ' ', '') AS term, count(*) OVER (PARTITION BY name) AS n_holding
    FROM (SELECT DISTINCT id, movie_id, unnest(cast_names || directors) AS name FROM ${catalog})
)
SELECT term, count(DISTINCT name) AS n_names, count(DISTINCT (id, movie_id)) AS n_rows,
       first(name ORDER BY n_holding DESC, name) AS top_name
FROM holders
WHERE term <> ''
GROUP BY term
HAVING n_names > 1
