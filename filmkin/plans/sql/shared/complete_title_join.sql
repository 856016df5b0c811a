SELECT * FROM ${title_join} WHERE COLUMNS(*) IS NOT NULL
