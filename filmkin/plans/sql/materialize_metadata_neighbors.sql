WITH cosines AS ${metadata_words_cosines}
SELECT * FROM ${ten_after_the_first}
