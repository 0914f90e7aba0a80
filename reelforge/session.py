"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Required for correct results: JSON objects with duplicate keys are valid, and the last value is kept.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batches and iterations repeat the same query plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("reelforge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the required settings to an externally created session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the current configuration plus ``settings``, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        # Application-level settings can't be set on a session and don't need to be copied.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently, so that small jobs use the cores that large jobs leave idle.

    Waits for all tasks to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
