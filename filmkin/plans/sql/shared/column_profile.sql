-- Type, size and nulls of every column of the table called profiled.
SELECT column_name,
       replace(replace(lower(facts.kind), 'varchar', 'string'), ' with time zone', '') AS data_type,
       facts.n_rows, count(*) OVER () AS n_columns, facts.n_null
FROM (
    UNPIVOT (
        SELECT {'kind': typeof(any_value(COLUMNS(*))), 'n_rows': count(*),
                'n_null': count(if(COLUMNS(*) IS NULL
                                   OR typeof(COLUMNS(*)) || COLUMNS(*) = 'DOUBLEnan', 1, NULL))}
        FROM profiled
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
