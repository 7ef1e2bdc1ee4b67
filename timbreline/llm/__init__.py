"""Operators that turn raw text into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``; either may be null, and neither has to be unique.
An operator that adds columns overwrites existing columns of the same name and preserves all others.
Most operators scan their input more than once, so it should be a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
