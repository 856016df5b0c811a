SELECT *, title IN (SELECT title FROM ${catalog}) AS in_catalog
FROM (
    SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, title,
           count(*) AS n_requests,
           count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 10 * 60e6) AS n_late
    FROM (SELECT DISTINCT * FROM title_requests WHERE title IS NOT NULL)
    GROUP BY ALL
)
