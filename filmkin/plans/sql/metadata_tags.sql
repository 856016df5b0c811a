SELECT id, movie_id,
       array_to_string([coalesce(array_to_string(l, ' '), '') FOR l IN lists], ' ') AS tags_joined,
       coalesce(array_to_string(flatten(lists), ' '), '') AS tags_flat
FROM (
    SELECT id, movie_id, [keywords[:3], cast_names[:3], directors, genres[:3]] AS lists
    FROM ${normalized_catalog}
)
