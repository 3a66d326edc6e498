"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a `text`; mixing also
requires a `source`. Other columns may have any name. When an operator adds columns to its input,
they overwrite input columns of the same name.

Multi-pass operators run eagerly and store the intermediate data their result depends on in the
shared directory (`spark.checkpoint.dir`). Their input must be deterministic across reads.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
