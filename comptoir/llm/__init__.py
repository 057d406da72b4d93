"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator takes a DataFrame of documents with ``doc_id`` and ``text``, and:

* ignores all other columns, regardless of name (filters pass them through unchanged);
* treats null text as an empty string and never truncates text;
* drops rows with a null ``doc_id``, since results could not reference them;
* treats duplicate rows as separate documents, while filters keep or drop all rows with the same id together;
* returns an empty DataFrame with the usual schema for empty input.

Task code is pickled by value, so executors need its dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
