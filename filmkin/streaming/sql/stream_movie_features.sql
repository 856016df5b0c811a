WITH tokens AS MATERIALIZED (
    WITH texts(id, movie_id, text) AS (
        SELECT DISTINCT id, change_id, overview FROM movie_changes WHERE op = 'upsert'
    )
    SELECT movie_id AS change_id, id, token
    FROM ${split_at_white_space}
    WHERE token NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'short')
)
SELECT change_id, id, bucket, count(*) * any_value(coalesce(idf, ln(n + 1))) AS weight
FROM tokens
JOIN ${token_buckets} USING (token)
LEFT JOIN ${idf_weights} USING (bucket), (SELECT count(*) AS n FROM ${catalog})
GROUP BY ALL
