"""Vector similarity search strategies that avoid a full cross join.

Each returns matches (query, item, similarity), where `query` and `item` are `row_id`s.
"""

import sys

from pyspark import cloudpickle

# Pickle this code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_SCHEMA = "query bigint, item bigint, similarity double"
