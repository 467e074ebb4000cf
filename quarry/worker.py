"""Ship executor-side Python code with the task instead of importing it there.

Functions handed to ``mapInPandas`` and ``applyInPandasWithState`` are
serialized with the task. Registering their module for by-value pickling lets
executors run them without the library being installed on every node.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
