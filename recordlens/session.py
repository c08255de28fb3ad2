"""Helpers for Spark session setup, concurrent job submission and observed metrics."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

# Config that must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A report builds hundreds of small query plans. These three settings reduce per-plan overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults applied unless the cluster or the caller overrides them.
_DEFAULT_CONFIG = {"spark.sql.session.timeZone": "UTC"}

_MAX_WAIT_SECONDS = 600


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Any other session with AQE enabled also works."""
    conf = SparkConf().setAppName("recordlens")
    conf.setAll(list({**_STARTUP_CONFIG, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key in _DEFAULT_CONFIG.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_CONFIG[key])
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


class ObservedMetrics:
    """Aggregate metrics collected by the first action on a DataFrame, without an extra pass.

    Attributes:
        rows: The observed DataFrame. Run the action on this instead of the input DataFrame.
    """

    def __init__(self, rows: DataFrame, /, **aggregates: Column) -> None:
        self._observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self.rows = rows.observe(self._observation, *metric_exprs)

    def result(self) -> dict[str, object]:
        """Return the metrics after the action, or ``{}`` if Spark optimized the DataFrame away."""
        # An overloaded listener bus can drop the metrics event, and Spark would then block forever.
        java_observation = self._observation._jo
        deadline = time.monotonic() + _MAX_WAIT_SECONDS
        while not java_observation.future().isCompleted():
            if time.monotonic() > deadline:
                raise TimeoutError(
                    "Raise spark.scheduler.listenerbus.eventqueue.capacity"
                )
            time.sleep(0.005)
        return self._observation.get if java_observation.getRow().size() else {}
