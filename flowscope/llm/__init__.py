"""Text corpus preparation for language model training: filter, deduplicate, mix, encode, shard.

Document operators read the columns ``doc_id`` and ``text``, and treat null text as empty.
They select the columns they need before adding any, so other column names cannot collide.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
