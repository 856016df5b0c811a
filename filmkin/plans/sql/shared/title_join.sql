-- Every movie row paired with every credit row of its title, repeats included.
SELECT movie_id, title, overview, genres, keywords, cast_list, crew
FROM movies JOIN credits USING (title)
