SELECT row_number() OVER (ORDER BY total DESC, term) - 1 AS term_id, *
FROM (SELECT term, sum(tf)::BIGINT AS total, count(*) AS df FROM ${tag_counts} GROUP BY term)
QUALIFY term_id < 20000
