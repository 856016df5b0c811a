SELECT row_number() OVER (ORDER BY id, movie_id) - 1 AS row_index, id, movie_id, title
FROM ${catalog}
