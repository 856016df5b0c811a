WITH texts AS (SELECT doc_id AS id, 0 AS movie_id, text FROM documents WHERE text IS NOT NULL),
weights AS MATERIALIZED ${smooth_weights},
scores AS (
    SELECT t.id AS doc_id, coalesce(sum(r.weight * q.weight), 0) AS similarity
    FROM texts t
    LEFT JOIN weights r ON r.id = t.id
    LEFT JOIN weights q ON q.id = 1 AND q.term = r.term
    WHERE t.id <> 1 AND 1 IN (SELECT id FROM texts)
    GROUP BY t.id
)
SELECT row_number() OVER (ORDER BY round(similarity, 6) DESC, doc_id) AS rank, *
FROM scores
QUALIFY rank <= 10
