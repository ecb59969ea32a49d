"""Text corpus preparation for language model training: cleaning, deduplication and mixing.

Nothing else in the library depends on this package. Its executor-side code is pickled by value, so
executors need numpy, pyarrow and xxhash installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
