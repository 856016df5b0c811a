-- Unit-length smoothed TF-IDF of texts(id, movie_id, text).
SELECT id, movie_id, term, tf,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY id, movie_id)) AS weight
FROM (
    SELECT *, tf * (ln((n + 1) / (count(*) OVER (PARTITION BY term) + 1)) + 1) AS raw
    FROM ${word_counts}, (SELECT count(*) AS n FROM texts)
)
