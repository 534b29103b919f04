"""Operators that prepare text corpora for training language models.

Functions that run on executors travel with their code, so the executors need
numpy, pyarrow and the other third-party packages, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
