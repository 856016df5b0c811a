WITH changed_movies AS MATERIALIZED ${movies_upsert}
SELECT * FROM (WITH movies AS (SELECT * FROM changed_movies) SELECT * FROM ${catalog_build})
