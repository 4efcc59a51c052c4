"""Prepare training data from a web-text corpus: extraction, filtering, deduplication and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
