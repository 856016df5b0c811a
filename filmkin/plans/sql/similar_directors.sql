WITH counts AS (
    SELECT d.name, k.keyword, count(DISTINCT id) AS n
    FROM ${normalized_catalog}, unnest(directors) AS d(name), unnest(keywords) AS k(keyword)
    WHERE id = movie_id AND d.name <> '' AND k.keyword <> ''
    GROUP BY ALL
), units AS MATERIALIZED (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY name)) AS weight FROM counts
), cosines AS (
    SELECT q.name AS director, r.name AS other_director, sum(q.weight * r.weight) AS similarity
    FROM units q JOIN units r ON q.keyword = r.keyword AND q.name <> r.name
    GROUP BY ALL
)
SELECT director,
       row_number() OVER (PARTITION BY director
                          ORDER BY round(similarity, 6) DESC, other_director) AS rank,
       other_director, similarity
FROM cosines
QUALIFY rank <= 10
