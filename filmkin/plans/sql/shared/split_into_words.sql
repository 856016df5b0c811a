-- The word tokens of texts(id, movie_id, text).
SELECT id, movie_id, generate_subscripts(tokens, 1) - 1 AS token_index, unnest(tokens) AS token
FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens FROM texts)
