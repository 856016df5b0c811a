WITH winners AS (
    SELECT * FROM movie_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM movies ANTI JOIN winners USING (id)
UNION ALL
SELECT id, title, overview, genres, keywords, original_language, release_date, vote_average, change_id
FROM winners
WHERE op = 'upsert'
