SELECT id, movie_id, generate_subscripts(words, 1) - 1 AS word_index, unnest(words) AS word
FROM (SELECT *, regexp_extract_all(overview, '[^\p{Z}\t-\r\x85]+') AS words FROM ${catalog})
