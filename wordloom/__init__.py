"""Data preparation, training and text generation for a word-level language model on Spark."""

import sys

from pyspark import cloudpickle

from wordloom.settings import Decoding, Schedule, WindowShape

__all__ = ["Decoding", "Schedule", "WindowShape"]
__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
