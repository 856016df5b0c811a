-- The counts of the words of texts(id, movie_id, text) that aren't stop words.
SELECT id, movie_id, token AS term, count(*) AS tf
FROM ${split_into_words}
WHERE token NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'long')
GROUP BY ALL
