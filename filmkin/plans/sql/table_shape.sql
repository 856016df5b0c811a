WITH profiled AS (SELECT * FROM title_requests)
SELECT * EXCLUDE (n_null) FROM ${column_profile}
