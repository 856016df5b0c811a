WITH repeats AS (
    SELECT 'movies' AS stage, n FROM (SELECT *, count(*) AS n FROM movies GROUP BY ALL)
    UNION ALL SELECT 'credits', n FROM (SELECT *, count(*) AS n FROM credits GROUP BY ALL)
    UNION ALL
    SELECT 'complete', n FROM (SELECT *, count(*) AS n FROM ${complete_title_join} GROUP BY ALL)
)
SELECT stage, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates
FROM unnest(['movies', 'credits', 'complete']) AS stages(stage) LEFT JOIN repeats USING (stage)
GROUP BY stage
