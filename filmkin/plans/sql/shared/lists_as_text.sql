-- films with its four name lists joined by '|'.
SELECT * REPLACE (
    coalesce(array_to_string(genres, '|'), '') AS genres,
    coalesce(array_to_string(keywords, '|'), '') AS keywords,
    coalesce(array_to_string(cast_names, '|'), '') AS cast_names,
    coalesce(array_to_string(directors, '|'), '') AS directors)
FROM films
