SELECT * EXCLUDE (query_title) FROM ${metadata_capped_lists} WHERE query_title = 'Twin Quessel'
