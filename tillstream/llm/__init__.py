"""Operators that prepare text, web pages, chats and embeddings for language model training.

Nothing else in the library imports this package. :mod:`tillstream.llm.jobs` applies each operator
to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
