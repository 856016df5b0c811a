SELECT id, movie_id, avg(similarity) AS mean_similarity FROM ${combined_cosines} GROUP BY ALL
