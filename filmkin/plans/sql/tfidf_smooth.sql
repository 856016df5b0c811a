WITH texts AS MATERIALIZED (SELECT id, movie_id, overview AS text FROM ${catalog})
SELECT * FROM ${smooth_weights}
