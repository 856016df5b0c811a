SELECT viewer_id, genre, count(DISTINCT request_id) AS n_requests,
       make_timestamp(epoch_us(max(requested_at))) AS last_requested_at
FROM title_requests
JOIN ${first_rows} ON query_title = title
JOIN (SELECT id, movie_id, unnest(genres) AS genre FROM ${normalized_catalog})
  ON id = query_id AND movie_id = query_movie_id
WHERE viewer_id IS NOT NULL AND genre <> ''
GROUP BY ALL
