"""Training corpus preparation: language ID, deduplication, mixing, tokenization and sharding.

Operators take a DataFrame and the names of the columns to use; ids are integers. Other columns pass
through unchanged regardless of name, except that an output column replaces one of the same
name. Empty input produces an empty result with the usual schema. Most operators scan their input
more than once, so it should be a materialized table or a cheap, deterministic view of one.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
