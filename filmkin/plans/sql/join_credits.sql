SELECT *, count(*) AS n_copies FROM ${title_join} GROUP BY ALL
