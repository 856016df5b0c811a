WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ${list_links}),
reached(id, movie_id, hops) USING KEY (id, movie_id) AS (
    SELECT query_id, query_movie_id, 0::BIGINT
    FROM ${first_rows}
    WHERE query_title = 'The Orvane Lantern'
    UNION ALL
    SELECT DISTINCT l.id, l.movie_id, hops + 1
    FROM reached r JOIN links l ON l.query_id = r.id AND l.query_movie_id = r.movie_id
    WHERE NOT EXISTS (FROM recurring.reached s WHERE s.id = l.id AND s.movie_id = l.movie_id)
)
SELECT id, movie_id, count(rank) AS n_listed, any_value(hops) AS hops
FROM ${catalog} LEFT JOIN links USING (id, movie_id) LEFT JOIN reached USING (id, movie_id)
GROUP BY ALL
