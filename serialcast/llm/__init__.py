"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and more columns) and ``jobs.py`` holds the jobs that apply them to a data
folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
