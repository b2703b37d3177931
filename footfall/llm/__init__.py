"""Text preparation for language-model training: filter, deduplicate, redact, format, pack, shard.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in footfall depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not footfall.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
