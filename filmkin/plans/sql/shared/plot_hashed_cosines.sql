WITH features AS (SELECT id, movie_id, bucket AS term, weight FROM ${plot_features_hashed})
SELECT * FROM ${cosine_matrix}
