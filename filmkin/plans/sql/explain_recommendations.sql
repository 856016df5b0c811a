WITH counts AS MATERIALIZED ${combined_word_counts},
products AS (
    SELECT l.* EXCLUDE (similarity), r.term, q.tf * r.tf AS product
    FROM ${materialize_neighbors} l
    LEFT JOIN counts q ON q.id = l.query_id AND q.movie_id = l.query_movie_id
    LEFT JOIN counts r ON r.id = l.id AND r.movie_id = l.movie_id AND r.term = q.term
)
SELECT query_id, query_movie_id, rank, id, movie_id, count(term) AS n_shared,
       first(term ORDER BY product DESC NULLS LAST, term) AS top_term,
       max(product) / sum(product) AS top_share
FROM products
GROUP BY ALL
