"""Entry point for a scheduled run, from dataset discovery through to planning the next requests."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all
from reelforge.operators.joins import pending_keys
from reelforge.plans.catalogue.build import get_or_create_cohort_extracts
from reelforge.plans.catalogue.datasets import discover_datasets
from reelforge.plans.enrichment.backlog import budgets_by_source, plan_requests
from reelforge.plans.enrichment.migration import migrate_once
from reelforge.plans.enrichment.saved import extract_saved_keys
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.enrichment.stores import SOURCES, store_path, update_store
from reelforge.plans.exports.snapshots import load_cached_export
from reelforge.plans.responses.screening import filter_by_source
from reelforge.session import run_concurrently
from reelforge.sources.scratch import materialise, resolve_output_folder
from reelforge.sources.stores import load_store, replace_store
from reelforge.sources.tables import Tables

logger = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when one or more sources fail. ``summary`` covers those that were refreshed and planned."""

    def __init__(self, failures: dict[str, Exception], summary: DataFrame | None):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures, self.summary = failures, summary


class _RefreshResult(NamedTuple):
    counts: DataFrame
    requests: DataFrame


def _refresh_source(source: Source, tables: Tables, budget: int) -> _RefreshResult:
    responses = tables["responses"]
    path = store_path(tables.out_dir, source)
    completed_keys = extract_saved_keys(
        filter_by_source(tables["saved_stores"], source.name)
    ).select(KEY)
    completed_keys = completed_keys.union(
        load_store(responses.sparkSession, path, source.schema).select(KEY)
    ).distinct()
    candidates = materialise(
        source.candidates(tables).join(
            completed_keys.withColumn("saved", F.lit(True)), KEY, "left"
        )
    )
    unsaved = candidates.filter("saved IS NULL").drop("saved")
    added_rows = update_store(source, unsaved, responses, path)
    counts = candidates.join(
        added_rows.groupBy(KEY).agg(F.count("*").alias("n_rows")), KEY, "left"
    ).selectExpr(
        f"'{source.name}' AS source_name",
        "count(*) AS n_candidates",
        "count(saved) AS n_saved",
        "count(n_rows) AS n_enriched",
        "coalesce(sum(n_rows), 0) AS n_rows_added",
        "count(*) - count(saved) - count(n_rows) AS n_pending",
    )
    return _RefreshResult(
        counts.withColumn("n_planned", F.least("n_pending", F.lit(budget))),
        plan_requests(source, pending_keys(unsaved, added_rows, KEY), budget),
    )


def refresh_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budgets: Mapping[str, int] | None = None,
    dump_dir: str | None = None,
    export_dir: str | None = None,
    store_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Discover the dumps, build the cohort, update all four stores and plan the next fetch.

    The gzip dumps in ``dump_dir``, the exports in ``export_dir`` and the legacy JSON files at
    ``store_paths`` override the tables in ``data_dir``; later runs reuse the outputs built from them.

    Each output is committed atomically, so a restart neither loses nor duplicates rows. Keys stored by an
    earlier run count as saved. If a source fails, the others finish before ``RefreshError`` is raised.
    """
    budgets = budgets_by_source(budgets)
    out_dir = resolve_output_folder(spark, out_dir)
    failures: dict[str, Exception] = {}

    def try_run_step(name: str, step: Callable, *args: object):
        try:
            return step(*args)
        except Exception as error:
            logger.exception("refreshing %s failed", name)
            failures[name] = error
            return None

    def refresh_stores() -> list[_RefreshResult]:
        extracts, *_ = run_concurrently(
            spark,
            lambda: get_or_create_cohort_extracts(spark, data_dir, out_dir, dump_dir),
            lambda: export_dir and load_cached_export(spark, export_dir, out_dir),
            lambda: store_paths and migrate_once(spark, store_paths, out_dir),
        )
        tables = Tables(spark, data_dir, out_dir)
        tables.use_titles(extracts["title_basics"])
        steps = (
            partial(
                try_run_step,
                source.name,
                _refresh_source,
                source,
                tables,
                budgets[source.name],
            )
            for source in SOURCES
        )
        return [result for result in run_concurrently(spark, *steps) if result]

    list_dumps = partial(
        try_run_step, "index", discover_datasets, spark, data_dir, out_dir
    )
    results, _ = run_concurrently(spark, refresh_stores, list_dumps)
    summary = None
    if results:
        summary, _ = run_concurrently(
            spark,
            lambda: replace_store(
                union_all(result.counts for result in results),
                f"{out_dir}/refresh_summary",
            ),
            lambda: replace_store(
                union_all(result.requests for result in results), f"{out_dir}/requests"
            ),
        )
    if failures:
        raise RefreshError(failures, summary) from next(iter(failures.values()))
    return summary
