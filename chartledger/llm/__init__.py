"""Operators that turn a raw text corpus into training data for language models.

A *documents* DataFrame has an integer ``doc_id`` and a ``text``; both are nullable and duplicate rows are allowed.
Columns added by an operator overwrite input columns of the same name. When an operator chooses between
documents, it orders them by ``doc_id`` ascending, with nulls last.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
