WITH tokens AS MATERIALIZED (SELECT token, count(*) AS n FROM ${plot_tokens} GROUP BY token)
SELECT bucket, count(*) AS n_tokens, sum(n)::BIGINT AS n_occurrences,
       first(token ORDER BY n DESC, token) AS top_token, max(n) / sum(n) AS top_share
FROM tokens JOIN ${token_buckets} USING (token)
GROUP BY bucket
HAVING n_tokens > 1
