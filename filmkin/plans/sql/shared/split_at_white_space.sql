-- The white-space tokens of texts(id, movie_id, text).
SELECT id, movie_id, generate_subscripts(tokens, 1) - 1 AS token_index, unnest(tokens) AS token
FROM (
    SELECT id, movie_id,
           regexp_split_to_array(
               regexp_replace(lower(text), '[ \t\n\v\f\r]+\z', ''), '[ \t\n\v\f\r]') AS tokens
    FROM texts
    WHERE NOT regexp_full_match(text, '[ \t\n\v\f\r]+')
)
