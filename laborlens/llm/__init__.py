"""Jobs that turn raw text into language-model training data.

One module per operation; ``jobs`` holds the jobs over a folder of tables. Tasks
receive this package's functions by value, so executors need NumPy, pandas and
PyArrow (and, for token counts, SentencePiece) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
