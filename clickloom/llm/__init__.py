"""Prepare a text corpus for training language models: clean, deduplicate, score and tokenise it.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they read no other column, regardless of its name. Empty input produces an
empty result. When text is decoded to characters, invalid UTF-8 bytes are treated as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
