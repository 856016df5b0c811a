SELECT recipe, query_title, rank, id, movie_id, title, similarity, poster_url
FROM (
    SELECT * FROM ${word_lists_by_title}
    UNION ALL BY NAME
    SELECT 'plot_hashed' AS recipe, * FROM ${plot_hashed_lists}
    UNION ALL BY NAME
    SELECT 'metadata_capped' AS recipe, * FROM ${metadata_capped_lists}
) JOIN ${image_urls} USING (movie_id)
WHERE query_title IN (
    'The Orvane Lantern', 'Twin Quessel', (SELECT min_by(title, (id, movie_id)) FROM ${catalog}))
