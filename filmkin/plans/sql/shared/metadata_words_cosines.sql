WITH features AS (SELECT id, movie_id, term, tf AS weight FROM ${metadata_word_counts})
SELECT * FROM ${cosine_matrix}
