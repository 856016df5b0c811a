SELECT recipe, (SELECT count(*) FROM ${catalog}) AS n_rows, n_terms, n_entries
FROM (
    SELECT 'plot_hashed', count(DISTINCT bucket), count(*) FROM ${plot_features_hashed}
    UNION ALL SELECT 'metadata_capped', count(DISTINCT term), count(*) FROM ${metadata_features_capped}
    UNION ALL SELECT 'plot_smooth', count(DISTINCT term), count(*) FROM ${tfidf_smooth}
    UNION ALL SELECT 'metadata_words', count(DISTINCT term), count(*) FROM ${metadata_word_counts}
    UNION ALL SELECT 'combined', count(DISTINCT term), count(*) FROM ${combined_word_counts}
) AS shapes(recipe, n_terms, n_entries)
