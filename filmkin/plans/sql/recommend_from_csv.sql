WITH movies AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM ${ingest_movies_csv})
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), credits AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM ${ingest_credits_csv})
    WHERE movie_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY movie_id) = 1
)
SELECT recipe, rank, id, movie_id, title, similarity
FROM (
    SELECT 'plot_hashed' AS recipe, * FROM ${plot_hashed_lists}
    UNION ALL BY NAME
    SELECT 'metadata_capped' AS recipe, * FROM ${metadata_capped_lists}
)
WHERE query_title = 'The Orvane Lantern'
