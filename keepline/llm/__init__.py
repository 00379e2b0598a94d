"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer key `doc_id` and a `text`. All operators treat null text as empty.
Row-wise operators (language, secrets, tokens, toxicity, HTML, URLs) return one row per input row,
regardless of its key. Operators that compare documents specify how they handle null and duplicate keys.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
