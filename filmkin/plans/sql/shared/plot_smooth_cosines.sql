WITH features AS ${tfidf_smooth}
SELECT * FROM ${cosine_matrix}
