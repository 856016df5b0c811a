SELECT column_name, source_id, generate_subscripts(names, 1) - 1 AS name_index, unnest(names) AS name
FROM ${name_lists}
WHERE column_name <> 'crew'
