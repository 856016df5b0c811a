WITH changed_movies AS MATERIALIZED ${movies_upsert},
old_terms AS (SELECT term, count(*) AS df FROM ${tfidf_smooth} GROUP BY term),
new_terms AS (
    WITH movies AS (SELECT * FROM changed_movies)
    SELECT term, count(*) AS df,
           ln((SELECT count(*) + 1 FROM ${catalog}) / (count(*) + 1)) + 1 AS idf
    FROM ${tfidf_smooth}
    GROUP BY term
)
SELECT term, coalesce(o.df, 0) AS df_before, coalesce(n.df, 0) AS df_after, idf
FROM old_terms o FULL JOIN new_terms n USING (term)
