WITH films AS (
    SELECT id, movie_id, genres[:3] AS genres, keywords[:3] AS keywords,
           cast_names[:3] AS cast_names, directors
    FROM ${catalog}
)
SELECT * FROM ${lists_as_text}
