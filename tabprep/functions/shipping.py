"""Ship a module's code to Python workers with the task.

Functions that run inside ``mapInPandas`` are pickled by reference by
default, which needs the package installed on every executor.  Registering
the module for pickling by value sends its code with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
