SELECT title, n_requests, coalesce(n_matches, 0) AS n_matches,
       query_id AS id, query_movie_id AS movie_id
FROM (SELECT title, count(DISTINCT request_id) AS n_requests FROM title_requests GROUP BY title)
LEFT JOIN (SELECT title, count(*) AS n_matches FROM ${catalog} GROUP BY title) USING (title)
LEFT JOIN ${first_rows} ON query_title = title
WHERE title IS NOT NULL
