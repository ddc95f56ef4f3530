"""Text corpus preparation for language model training: scanning, filtering, deduplication and mixing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
