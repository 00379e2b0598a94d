"""Reduce Python worker overhead across the hundreds of short tasks in a model fit."""

import gc
import sys

from pyspark import cloudpickle

_GC_FREEZE_THRESHOLD = 20_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def freeze_worker_gc() -> None:
    """Exclude a worker's loaded objects from post-task garbage collection, which would take longer than the task."""
    if len(gc.get_objects(generation=2)) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
