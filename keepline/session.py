"""SparkSession setup for the CLI and helpers for running independent Spark jobs concurrently."""

import os
import pickle
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Recording the call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}
# Use Unix domain sockets locally: short Python tasks take twice as long over TCP, and a model fit runs hundreds.
# Clusters must opt in, because a container's temp directory can exceed the socket path length limit.
SINGLE_MACHINE_SETTINGS = SESSION_SETTINGS | {
    "spark.python.unix.domain.socket.enabled": os.name == "posix"
}


def create_session(app_name: str = "keepline") -> SparkSession:
    """Get or create a SparkSession with the Spark UI disabled.

    Unless configured, driver memory and shuffle partitions default to values suited to a single machine.
    """
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    settings = SESSION_SETTINGS if is_spark_submit else SINGLE_MACHINE_SETTINGS
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    sc = spark.sparkContext
    sc.setLogLevel("WARN")
    if sc.master.startswith("local") and not sc.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    A model fit is a long sequence of short jobs that leaves executors idle in between, so concurrent
    fits improve cluster utilization. The first exception is re-raised and pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return parallel_map(spark, lambda step: step(), steps, len(steps))


class _PickleByValue:
    """Wrapper that serializes an object and its code with cloudpickle, and unpickles as that object.

    A plain broadcast would pickle functions and classes by reference only.
    """

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model or function of bounded size, pickled by value, so each executor receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
