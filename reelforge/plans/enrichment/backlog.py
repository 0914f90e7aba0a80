"""Track, prioritise and schedule the pending keys of each enrichment source."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import four_digit_year
from reelforge.functions.pairs import literal_map
from reelforge.operators.columns import union_all, union_with_schema_evolution
from reelforge.operators.ranking import add_row_numbers, limit_with_position
from reelforge.plans.enrichment.saved import extract_saved_keys
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.enrichment.stores import (
    BOX_OFFICE,
    DETAILS,
    RATINGS,
    SEARCH,
    SOURCES,
    get_pending_candidates,
)
from reelforge.plans.network.reach import title_centrality
from reelforge.plans.responses.screening import filter_by_source, validate_responses
from reelforge.session import map_concurrently
from reelforge.sources.scratch import materialise, resolve_output_folder
from reelforge.sources.stores import replace_store
from reelforge.sources.tables import Tables

TITLE_SOURCES = (RATINGS, SEARCH, BOX_OFFICE)

# Keys per run when the backlog is processed in small, frequent batches.
DEFAULT_REQUEST_BUDGETS = {
    "ratings": 500,
    "details": 100,
    "search": 500,
    "boxoffice": 500,
}


def get_candidate_progress(
    tables: Tables, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return all candidates with ``saved`` (in a file or store), ``accepted``, ``n_attempts`` and ``last_status``."""
    source_names = [source.name for source in sources]
    attempts = validate_responses(
        filter_by_source(tables["responses"], *source_names)
    ).selectExpr("source_name", KEY, "seq", "http_status", "defect IS NULL AS accepted")
    stored_keys = (
        tables.output(f"stores/{source.name}", source.schema).select(
            F.lit(source.name), KEY
        )
        for source in sources
    )
    saved_keys = reduce(
        DataFrame.union,
        stored_keys,
        extract_saved_keys(filter_by_source(tables["saved_stores"], *source_names)),
    )
    progress = (
        attempts.unionByName(
            saved_keys.withColumn("saved", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("source_name", KEY)
        .agg(
            F.bool_or("saved").alias("saved"),
            F.bool_or("accepted").alias("accepted"),
            F.count("seq").alias("n_attempts"),
            F.max_by("http_status", "seq").alias("last_status"),
        )
    )
    candidates = union_with_schema_evolution(
        *(
            source.candidates(tables).withColumn("source_name", F.lit(source.name))
            for source in sources
        )
    )
    defaults = {"saved": False, "accepted": False, "n_attempts": 0}
    return candidates.join(progress, ["source_name", KEY], "left").fillna(defaults)


def _get_backlog(tables: Tables, sources: Sequence[Source] = SOURCES) -> DataFrame:
    return get_candidate_progress(tables, sources).filter("NOT (saved OR accepted)")


def _numeric_sort_key() -> Column:
    """Return a sort column that, followed by the request key, orders ids numerically and title keys as strings."""
    return F.when(
        F.col("source_name") == DETAILS.name, F.col(KEY).try_cast("bigint")
    ).otherwise(0)


def pending_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every source's pending keys with their attempt count and last HTTP status."""
    return _get_backlog(Tables(spark, data_dir, out_dir)).select(
        "source_name", KEY, "n_attempts", "last_status"
    )


def apply_source_overrides(
    defaults: Mapping[str, int], overrides: Mapping[str, int] | None
) -> dict[str, int]:
    """Merge per-source overrides into the defaults, raising ``ValueError`` for unknown sources."""
    unknown_sources = sorted(set(overrides or ()) - set(defaults))
    if unknown_sources:
        raise ValueError(f"unknown sources: {', '.join(unknown_sources)}")
    return {**defaults, **(overrides or {})}


def budgets_by_source(overrides: Mapping[str, int] | None) -> dict[str, int]:
    """Return the maximum number of requests per run for each source."""
    return apply_source_overrides(
        {source.name: source.budget for source in SOURCES}, overrides
    )


def plan_requests(source: Source, pending: DataFrame, budget: int) -> DataFrame:
    """Build requests for a source's first ``budget`` pending keys, in ascending key order."""
    with_sort_key = pending.withColumn("source_name", F.lit(source.name)).withColumn(
        "key_number", _numeric_sort_key()
    )
    batch = limit_with_position(with_sort_key, budget, ["key_number", KEY])
    return source.requests(batch).select("source_name", KEY, "position", "request_url")


def plan_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budgets: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write the next run's ``requests/`` for each source's lowest keys that are not yet saved, stored or fetched."""
    budgets, tables = budgets_by_source(budgets), Tables(spark, data_dir, out_dir)

    def plan_source_requests(source: Source) -> DataFrame:
        pending = source.unanswered(
            get_pending_candidates(source, tables), tables["responses"]
        )
        return plan_requests(source, pending, budgets[source.name])

    plans = map_concurrently(spark, plan_source_requests, SOURCES).values()
    return replace_store(
        union_all(plans), f"{resolve_output_folder(spark, out_dir)}/requests"
    )


def prioritise_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budgets: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the next run's requests for title-keyed sources, prioritised by title centrality within each budget.

    A key's ``priority`` is its title's centrality relative to the mean, divided by its failed
    attempts plus one, so that even a central title is deprioritised if it keeps failing.
    """
    budgets = budgets_by_source(budgets)
    scores = materialise(
        title_centrality(spark, data_dir).selectExpr(f"tconst AS {KEY}", "score")
    )
    normalised_score = F.coalesce(
        F.col("score") / scores.agg(F.avg("score")).scalar(), F.lit(0.0)
    )
    priority = F.round(normalised_score / (F.col("n_attempts") + 1), 6)
    backlog = _get_backlog(Tables(spark, data_dir, out_dir), TITLE_SOURCES).join(
        scores, KEY, "left"
    )
    prioritised = materialise(
        backlog.select("source_name", KEY, "name", priority.alias("priority"))
    )

    def plan_source_requests(source: Source) -> DataFrame:
        source_backlog = filter_by_source(prioritised, source.name).withColumn(
            "rank", -F.col("priority")
        )
        return source.requests(
            limit_with_position(source_backlog, budgets[source.name], ["rank", KEY])
        )

    return union_all(map(plan_source_requests, TITLE_SOURCES)).select(
        "source_name", KEY, "position", "priority", "request_url"
    )


def schedule_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Assign pending keys to future runs, fewest attempts first, so failing keys cannot starve the others."""
    run_size = literal_map(apply_source_overrides(DEFAULT_REQUEST_BUDGETS, run_sizes))[
        F.col("source_name")
    ]
    backlog = _get_backlog(Tables(spark, data_dir, out_dir))
    backlog = backlog.select(
        "source_name", KEY, "n_attempts", _numeric_sort_key().alias("key_number")
    )
    queue = add_row_numbers(backlog, "source_name", ["n_attempts", "key_number", KEY])
    run_no = F.ceil(F.col("position") / run_size)
    return queue.select(
        "source_name", KEY, "n_attempts", "position", run_no.alias("run_no")
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report enrichment coverage for each title-keyed source, by decade and overall."""
    tables = Tables(spark, data_dir, out_dir)
    year = F.col("start_year")
    decade = F.when(
        four_digit_year(year).isNotNull(), F.concat(year.substr(1, 3), F.lit("0s"))
    ).otherwise("unknown")
    decades = tables["title_basics"].select(
        F.col("tconst").alias(KEY), decade.alias("decade")
    )
    counts = (
        get_candidate_progress(tables, TITLE_SOURCES)
        .join(decades, KEY)
        .groupingSets(
            [["source_name", "decade"], ["source_name"]], "source_name", "decade"
        )
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("count_if(saved) AS n_saved"),
            F.expr("count_if(NOT saved AND accepted) AS n_accepted"),
            F.expr(
                "count_if(NOT saved AND NOT accepted AND n_attempts > 0) AS n_tried"
            ),
            F.expr("count_if(NOT saved AND n_attempts = 0) AS n_untried"),
        )
    )
    return counts.fillna({"decade": "all"}).withColumn(
        "done_share", F.expr("(n_saved + n_accepted) / n_candidates")
    )
