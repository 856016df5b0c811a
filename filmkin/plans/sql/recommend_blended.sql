SELECT query_id, query_movie_id,
       row_number() OVER (PARTITION BY query_id, query_movie_id
                          ORDER BY round(score, 6) DESC, id, movie_id) AS rank,
       id, movie_id, plot_similarity, metadata_similarity, score
FROM (
    SELECT p.*, p.similarity AS plot_similarity, m.similarity AS metadata_similarity,
           (p.similarity + m.similarity) / 2 AS score
    FROM ${plot_smooth_cosines} p
    JOIN ${metadata_words_cosines} m USING (query_id, query_movie_id, id, movie_id)
)
WHERE score > 0 AND title <> query_title
QUALIFY rank <= 10
