-- The fields of the records that fit their file's header, if that names each of needed(names) once.
SELECT [f[list_position(header, name)] FOR name IN names] AS f
FROM (
    SELECT f, first_value(f) OVER (PARTITION BY file_name ORDER BY record_id) AS header
    FROM ${csv_fields}
), needed
WHERE len(f) = len(header)
  AND list_bool_and([len([h FOR h IN header IF h = name]) = 1 FOR name IN names])
