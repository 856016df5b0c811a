SELECT column_name, source_id,
       CASE WHEN entries IS NULL THEN 'not_json_array'
            WHEN list_bool_or([(e ->> 'name') IS NULL FOR e IN entries]) THEN 'missing_name'
            WHEN list_bool_or([(e ->> 'job') IS NULL FOR e IN entries]) AND column_name = 'crew'
                THEN 'missing_job' END AS problem
FROM ${json_cells}
WHERE problem IS NOT NULL
