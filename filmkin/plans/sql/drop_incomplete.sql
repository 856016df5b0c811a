SELECT * FROM ${join_credits} WHERE COLUMNS(*) IS NOT NULL
