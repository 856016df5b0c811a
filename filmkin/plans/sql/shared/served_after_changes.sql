-- Every title's combined list with posters, on the catalog that the movie changes leave.
WITH changed_movies AS MATERIALIZED ${movies_upsert}
SELECT * FROM (
    WITH movies AS (SELECT * FROM changed_movies)
    SELECT query_title, rank, id, movie_id, title, similarity, poster_url
    FROM ${materialize_neighbors}
    NATURAL JOIN ${first_rows}
    NATURAL JOIN ${catalog}
    NATURAL JOIN ${image_urls}
)
