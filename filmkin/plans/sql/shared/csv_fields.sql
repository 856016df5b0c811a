-- The fields of records(csv_text), unquoted, with null for the texts that mark a missing value.
SELECT [if(f IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, f)
        FOR f IN [if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c) FOR c IN cells]] AS f,
       file_name, record_id
FROM (SELECT *, regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS cells FROM records)
