WITH profiled AS (SELECT * FROM movie_changes)
SELECT column_name, n_null FROM ${column_profile}
