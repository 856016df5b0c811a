WITH tokens AS MATERIALIZED ${plot_tokens}
SELECT id, movie_id, bucket, count(*) AS tf
FROM tokens JOIN ${token_buckets} USING (token)
GROUP BY ALL
