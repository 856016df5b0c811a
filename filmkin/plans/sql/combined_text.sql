SELECT id, movie_id, director,
       array_to_string([coalesce(array_to_string(l, ' '), '')
                        FOR l IN [[overview], cast_names, directors[:1], keywords, genres]],
                       ' ') AS soup
FROM ${normalized_catalog}
