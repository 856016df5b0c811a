-- The names in each JSON cell; of the crew, only the directors.
SELECT column_name, source_id,
       coalesce([e ->> 'name' FOR e IN entries
                 IF (e ->> 'name') IS NOT NULL
                    AND (column_name <> 'crew' OR (e ->> 'job') = 'Director')], []) AS names
FROM ${json_cells}
