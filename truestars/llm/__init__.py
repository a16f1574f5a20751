"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its Python functions are pickled by value and
shipped with the tasks, so executors need the third-party packages but not `truestars` itself.

Every operator makes two guarantees. Empty input produces empty output. Columns that an operator
does not reference never affect it, regardless of their names: they pass through unchanged if it
returns the input rows, and are dropped if it defines its own output schema.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
