-- The list of every catalog title under each of the three recipes that split texts into words.
SELECT recipe, query_title, rank, id, movie_id, title, similarity
FROM ${all_stored_lists} NATURAL JOIN ${first_rows} NATURAL JOIN ${catalog}
