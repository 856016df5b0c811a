WITH features AS (
    SELECT id, movie_id, term, tf AS weight
    FROM ${combined_word_counts}
    QUALIFY 20 * count(*) OVER (PARTITION BY term) <= (SELECT count(*) FROM ${catalog})
)
SELECT query_id, query_movie_id,
       row_number() OVER (PARTITION BY query_id, query_movie_id
                          ORDER BY round(similarity, 6) DESC, id, movie_id) AS rank,
       id, movie_id, similarity
FROM ${cosine_matrix}
WHERE similarity > 0 AND (id, movie_id) <> (query_id, query_movie_id)
QUALIFY rank <= 10
