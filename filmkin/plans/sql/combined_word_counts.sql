WITH texts AS (SELECT id, movie_id, soup AS text FROM ${combined_text})
SELECT * FROM ${word_counts}
