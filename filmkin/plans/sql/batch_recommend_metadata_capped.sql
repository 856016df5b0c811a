SELECT * FROM ${metadata_capped_lists} WHERE query_title IN (SELECT title FROM title_requests)
