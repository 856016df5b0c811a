WITH movies AS MATERIALIZED (
    WITH records AS (SELECT * FROM movies_csv),
    needed AS (SELECT ['id', 'title', 'overview', 'genres', 'keywords'] AS names)
    SELECT * FROM (
        SELECT DISTINCT try_cast(regexp_extract(f[1], '\A[+-]?\d+\z') AS BIGINT) AS id,
               f[2] AS title, f[3] AS overview, f[4] AS genres, f[5] AS keywords
        FROM ${csv_by_header})
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), credits AS MATERIALIZED (
    WITH records AS (SELECT * FROM credits_csv),
    needed AS (SELECT ['movie_id', 'title', 'cast_list', 'crew'] AS names)
    SELECT * FROM (
        SELECT DISTINCT try_cast(regexp_extract(f[1], '\A[+-]?\d+\z') AS BIGINT) AS movie_id,
               f[2] AS title, f[3] AS cast_list, f[4] AS crew
        FROM ${csv_by_header})
    WHERE movie_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY movie_id) = 1
)
SELECT * FROM ${word_lists_by_title}
