(WITH profiled AS (SELECT * FROM movies) SELECT 'movies' AS stage, * FROM ${column_profile})
UNION ALL (WITH profiled AS (SELECT * FROM credits) SELECT 'credits', * FROM ${column_profile})
UNION ALL (WITH profiled AS ${title_join} SELECT 'joined', * FROM ${column_profile})
UNION ALL (WITH profiled AS ${complete_title_join} SELECT 'complete', * FROM ${column_profile})
