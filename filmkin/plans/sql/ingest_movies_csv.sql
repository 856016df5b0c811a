WITH records AS (SELECT * FROM movies_csv)
SELECT try_cast(regexp_extract(f[1], '\A[+-]?\d+\z') AS BIGINT) AS id,
       f[2] AS title, f[3] AS overview, f[4] AS genres, f[5] AS keywords, f[6] AS original_language,
       try_cast(regexp_extract(f[7], '\A\d{4}-\d\d-\d\d\z') AS DATE) AS release_date,
       try_cast(regexp_extract(f[8], '\A[-+.eE\d]+\z') AS DOUBLE) AS vote_average
FROM ${csv_fields}
WHERE len(f) = 8
  AND (f[1] IS NULL OR id IS NOT NULL)
  AND (f[7] IS NULL OR release_date IS NOT NULL)
  AND (f[8] IS NULL OR vote_average IS NOT NULL)
