WITH titles AS MATERIALIZED ${first_rows},
steps AS (
    SELECT requested_at, title AS query_title, lead(title) OVER by_time AS title,
           lead(epoch_us(requested_at)) OVER by_time - epoch_us(requested_at) AS gap
    FROM (SELECT DISTINCT * FROM title_requests WHERE viewer_id IS NOT NULL)
    WINDOW by_time AS (PARTITION BY viewer_id ORDER BY requested_at, request_id)
), hits AS (
    SELECT query_title, title, min(rank) AS rank
    FROM ${materialize_neighbors} NATURAL JOIN titles NATURAL JOIN ${catalog}
    GROUP BY ALL
)
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, count(*) AS n_steps,
       count(rank) AS n_hits, count(rank) / count(*) AS hit_rate, avg(coalesce(1 / rank, 0)) AS mrr
FROM steps LEFT JOIN hits USING (query_title, title)
WHERE gap <= 30 * 60e6 AND title <> query_title
  AND title IN (SELECT query_title FROM titles) AND query_title IN (SELECT query_title FROM titles)
GROUP BY request_day
