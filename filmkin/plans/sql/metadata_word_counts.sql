WITH texts AS (SELECT id, movie_id, tags_flat AS text FROM ${metadata_tags})
SELECT * FROM ${word_counts}
