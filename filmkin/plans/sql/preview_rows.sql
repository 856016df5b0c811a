SELECT row_number() OVER (ORDER BY id, movie_id) - 1 AS row_index, *
FROM ${catalog_build}
QUALIFY row_index < 2
