WITH scores AS (
    UNPIVOT (SELECT * FROM ${cosine_pairs} NATURAL JOIN movie_pairs WHERE is_similar IN (0, 1))
    ON plot_hashed, metadata_capped, plot_smooth, metadata_words, combined
    INTO NAME recipe VALUE score
), ranked AS (
    SELECT recipe, is_similar, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scores
    WINDOW by_score AS (PARTITION BY recipe ORDER BY round(score, 6))
)
SELECT recipe, count(*) FILTER (is_similar = 1) AS n_positive,
       count(*) FILTER (is_similar = 0) AS n_negative,
       (sum(mean_rank * is_similar) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM unnest(['plot_hashed', 'metadata_capped', 'plot_smooth', 'metadata_words', 'combined'])
    AS recipes(recipe)
LEFT JOIN ranked USING (recipe)
GROUP BY recipe
