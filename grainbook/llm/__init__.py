"""Prepare a text corpus for training a language model: filter, deduplicate, score, mix and pack it.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, each row
is a separate document even if its id is null or duplicated, null text is treated as empty, texts are processed in full,
and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
