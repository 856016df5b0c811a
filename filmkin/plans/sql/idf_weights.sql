SELECT bucket, count(*) AS df, ln((SELECT count(*) + 1 FROM ${catalog}) / (count(*) + 1)) AS idf
FROM ${hashed_tf}
GROUP BY bucket
