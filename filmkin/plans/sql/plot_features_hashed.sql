SELECT id, movie_id, bucket, tf, tf * idf AS weight
FROM ${hashed_tf} JOIN ${idf_weights} USING (bucket)
