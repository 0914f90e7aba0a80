"""Retry films that a source previously reported as not found.

A ``not found`` row permanently marks its key as complete, even though sources keep adding films. A
film counts as a *miss* while all of its rows are marked ``not found``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all, union_with_schema_evolution
from reelforge.operators.joins import salted_join
from reelforge.operators.reshape import NOT_FOUND
from reelforge.plans.enrichment.box_office import DISTRIBUTOR
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.enrichment.stores import (
    BOX_OFFICE,
    SEARCH,
    adopt_saved_rows,
    store_path,
    stored_rows,
    update_store,
)
from reelforge.session import map_concurrently
from reelforge.sources.scratch import (
    checkpoint,
    materialise,
    materialise_and_count,
    resolve_output_folder,
)
from reelforge.sources.stores import empty_table, replace_store
from reelforge.sources.tables import Tables

_NOT_FOUND_CONDITIONS = {
    SEARCH: f"trackName <=> '{NOT_FOUND}' AND trackId IS NULL",
    BOX_OFFICE: f"`{DISTRIBUTOR}` <=> '{NOT_FOUND}'",
}

# Replacement rows carry a flag and the original miss's capture time so that reruns produce the same report.
_REPLACEMENT_SCHEMA = "replaces_miss boolean, missed_at timestamp_ntz"


def _get_not_found_films(source: Source, tables: Tables, store: DataFrame) -> DataFrame:
    """Return films that were initially not found, with ``missed_at``, ``n_stored`` and ``stored_seq`` if replaced."""
    with_replacement_columns = union_with_schema_evolution(
        store, empty_table(tables.spark, _REPLACEMENT_SCHEMA)
    )
    film_summary = with_replacement_columns.groupBy(KEY).agg(
        F.expr(
            f"bool_and(replaces_miss <=> true OR {_NOT_FOUND_CONDITIONS[source]}) AS missed"
        ),
        F.expr("max(IF(replaces_miss, missed_at, captured)) AS missed_at"),
        F.expr("count(*) AS n_stored"),
        F.expr("max(IF(replaces_miss, seq, NULL)) AS stored_seq"),
    )
    return materialise(
        film_summary.filter("missed")
        .drop("missed")
        .join(source.candidates(tables), KEY)
    )


def _recheck_source(source: Source, tables: Tables, cutoff: Column) -> DataFrame:
    path = store_path(tables.out_dir, source)
    candidates = source.candidates(tables)
    adopt_saved_rows(source, tables)
    update_store(source, candidates, tables["responses"], path)
    store = stored_rows(source, tables)
    misses = _get_not_found_films(source, tables, store)
    response_rows = checkpoint(
        source.rows_of_all_answers(
            misses.select(*candidates.columns), tables["responses"]
        )
    )
    response_summary = response_rows.groupBy(KEY, "seq", "captured").agg(
        F.expr(f"bool_and({_NOT_FOUND_CONDITIONS[source]}) AS missed"),
        F.count("*").alias("n_rows"),
    )
    film_summary = response_summary.groupBy(KEY).agg(
        F.expr("min(IF(missed, NULL, struct(seq, n_rows))) AS first_hit"),
        F.max("captured").alias("answered_at"),
    )
    is_new_hit = "first_hit IS NOT NULL AND stored_seq IS NULL"
    films, n_new_hits = materialise_and_count(
        misses.join(film_summary, KEY, "left"), is_new_hit
    )
    if n_new_hits:
        new_hits = films.filter(is_new_hit).selectExpr(
            KEY, "first_hit.seq", "true AS replaces_miss", "missed_at"
        )
        unchanged_rows = salted_join(store, new_hits.select(KEY), KEY, "left_anti")
        replace_store(
            union_with_schema_evolution(
                unchanged_rows, source.widen(response_rows.join(new_hits, [KEY, "seq"]))
            ),
            path,
        )
    seq = F.coalesce("stored_seq", "first_hit.seq")
    last_checked = F.greatest("missed_at", "answered_at")
    outcome = (
        F.when(seq.isNotNull(), "found")
        .when(last_checked >= cutoff, "recent")
        .otherwise("due")
    )
    return source.requests(films).select(
        F.lit(source.name).alias("source_name"),
        F.col(KEY).alias("tconst"),
        outcome.alias("outcome"),
        seq.alias("seq"),
        F.expr(f"IF({is_new_hit}, first_hit.n_rows, n_stored) AS n_rows"),
        last_checked.alias("last_checked"),
        F.when(outcome == "due", F.col("request_url")).alias("request_url"),
    )


def recheck_not_found(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime | str = "2024-01-01",
) -> DataFrame:
    """Replace misses in the search and box-office stores with their first hit, and plan retries for stale misses.

    Misses last checked before ``cutoff`` are due and are written to ``recheck_requests/``. Each store is
    replaced atomically, so an interrupted run leaves every key with either its old rows or its new ones.
    """
    tables = Tables(spark, data_dir, resolve_output_folder(spark, out_dir))
    recheck = partial(
        _recheck_source, tables=tables, cutoff=F.lit(str(cutoff)).cast("timestamp_ntz")
    )
    films = union_all(map_concurrently(spark, recheck, _NOT_FOUND_CONDITIONS).values())
    retry_requests = films.filter("outcome = 'due'").selectExpr(
        "source_name", f"tconst AS {KEY}", "request_url"
    )
    replace_store(retry_requests, f"{tables.out_dir}/recheck_requests")
    return films
