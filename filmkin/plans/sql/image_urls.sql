SELECT DISTINCT movie_id, poster_url
FROM credits LEFT JOIN ${stream_poster_cache} USING (movie_id)
