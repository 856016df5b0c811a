-- The catalog with every name in lower case and without spaces.
SELECT id, movie_id, title, overview, directors[1] AS director,
       [replace(lower(n), ' ', '') FOR n IN genres] AS genres,
       [replace(lower(n), ' ', '') FOR n IN keywords] AS keywords,
       [replace(lower(n), ' ', '') FOR n IN cast_names] AS cast_names,
       [replace(lower(n), ' ', '') FOR n IN directors] AS directors
FROM ${catalog}
