SELECT id, movie_id,
       row_number() OVER (PARTITION BY id, movie_id ORDER BY token_index) - 1 AS token_index, token
FROM ${tokenize_whitespace}
WHERE token NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'short')
