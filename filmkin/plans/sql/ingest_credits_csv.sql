WITH records AS (SELECT * FROM credits_csv)
SELECT try_cast(regexp_extract(f[1], '\A[+-]?\d+\z') AS BIGINT) AS movie_id,
       f[2] AS title, f[3] AS cast_list, f[4] AS crew
FROM ${csv_fields}
WHERE len(f) = 4 AND (f[1] IS NULL OR movie_id IS NOT NULL)
