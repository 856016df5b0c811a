WITH cosines AS (
    SELECT query_id AS left_id, id AS right_id, a.similarity AS plot_hashed,
           b.similarity AS metadata_capped, c.similarity AS plot_smooth,
           d.similarity AS metadata_words, e.similarity AS combined
    FROM ${plot_hashed_cosines} a
    JOIN ${metadata_capped_cosines} b USING (query_id, query_movie_id, id, movie_id)
    JOIN ${plot_smooth_cosines} c USING (query_id, query_movie_id, id, movie_id)
    JOIN ${metadata_words_cosines} d USING (query_id, query_movie_id, id, movie_id)
    JOIN ${combined_cosines} e USING (query_id, query_movie_id, id, movie_id)
    WHERE query_id = query_movie_id AND id = movie_id
)
SELECT * EXCLUDE (is_similar) FROM movie_pairs LEFT JOIN cosines USING (left_id, right_id)
