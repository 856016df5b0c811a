SELECT * EXCLUDE (query_title) FROM ${plot_hashed_lists} WHERE query_title = 'The Orvane Lantern'
