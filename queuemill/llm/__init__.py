"""Operators that turn raw pages and documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``.
Every operator reads only those columns regardless of other column names, treats null text as an
empty string, processes text of any length in full, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
