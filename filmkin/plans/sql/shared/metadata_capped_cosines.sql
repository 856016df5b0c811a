WITH features AS (SELECT id, movie_id, term, tf AS weight FROM ${metadata_features_capped})
SELECT * FROM ${cosine_matrix}
