"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` with its code. Each Python worker deserializes it once for all tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


@dataclass(frozen=True)
class _PickledByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    The default broadcast pickler would only serialize the value's classes by reference.
    """

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
