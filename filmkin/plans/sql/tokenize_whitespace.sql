WITH texts AS (SELECT id, movie_id, overview AS text FROM ${catalog})
SELECT * FROM ${split_at_white_space}
