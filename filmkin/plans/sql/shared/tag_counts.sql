WITH texts AS (SELECT id, movie_id, tags_joined AS text FROM ${metadata_tags})
SELECT id, movie_id, token AS term, count(*) AS tf FROM ${split_at_white_space} GROUP BY ALL
