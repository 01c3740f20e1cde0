"""Ship this package's pure-Python helpers to Python workers by value.

Functions that run inside ``mapInPandas`` refer to helpers of this package.
Registering the package with cloudpickle sends their code with the task, so
executors need not have the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["votelens"])
