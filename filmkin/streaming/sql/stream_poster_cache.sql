WITH fetches AS (
    SELECT *, if(json_type(document, '$.poster_path') = 'VARCHAR', document ->> 'poster_path', '')
              AS path
    FROM (SELECT *, if(json_valid(payload), payload, '{}') AS document FROM poster_payloads)
)
SELECT movie_id,
       last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (path <> '') AS poster_fetch_id,
       'https://img.example/w500/' || last(path ORDER BY fetched_at, fetch_id) FILTER (path <> '')
           AS poster_url,
       make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at
FROM fetches
GROUP BY movie_id
