SELECT 'combined' AS recipe, * FROM ${materialize_neighbors}
UNION ALL SELECT 'metadata_words', * FROM ${materialize_metadata_neighbors}
UNION ALL SELECT 'plot_smooth', * FROM ${materialize_plot_neighbors}
