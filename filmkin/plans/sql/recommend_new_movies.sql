WITH weights AS MATERIALIZED ${tfidf_smooth},
model AS (
    SELECT term, ln((SELECT count(*) + 1 FROM ${catalog}) / (count(*) + 1)) + 1 AS idf
    FROM weights
    GROUP BY term
), texts AS (
    SELECT id, 0 AS movie_id, overview AS text FROM ${movies_upsert} ANTI JOIN movies USING (id)
), queries AS (
    SELECT id AS new_id, term,
           tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS query_weight
    FROM ${word_counts} JOIN model USING (term)
), scores AS (
    SELECT new_id, id, movie_id, sum(query_weight * weight) AS similarity
    FROM queries JOIN weights USING (term)
    GROUP BY ALL
)
SELECT new_id,
       row_number() OVER (PARTITION BY new_id
                          ORDER BY round(similarity, 6) DESC, id, movie_id) AS rank,
       id, movie_id, similarity
FROM scores
QUALIFY rank <= 10
