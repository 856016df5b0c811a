SELECT id, movie_id, term_id, term, tf FROM ${tag_counts} JOIN ${metadata_vocabulary} USING (term)
