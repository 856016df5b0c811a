WITH films AS (SELECT * EXCLUDE (title, overview, director) FROM ${normalized_catalog})
SELECT * FROM ${lists_as_text}
