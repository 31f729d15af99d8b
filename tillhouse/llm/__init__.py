"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

The operators take DataFrames of ``documents`` (``doc_id``, ``text``), ``pages`` or ``conversations``. Extra
columns may have any name; they are ignored, or passed through when an operator returns its input rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow, xxhash and tiktoken but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
