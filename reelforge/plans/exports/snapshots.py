"""Read dated export snapshots and track changes to their ids and titles."""

import hashlib
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.functions.dates import export_date, latest_export_filename
from reelforge.functions.pairs import literal_map
from reelforge.functions.variants import (
    boolean_value,
    integer_value,
    get_variant_field,
    number_value,
    string_value,
)
from reelforge.operators.columns import evaluate_once
from reelforge.operators.documents import parse_json_objects
from reelforge.operators.ranking import last_per_key
from reelforge.plans.catalogue.datasets import select_downloaded_files
from reelforge.sources.folders import fingerprint
from reelforge.sources.lines import list_line_files, read_lines, write_json_line_files
from reelforge.sources.scratch import new_scratch_path, resolve_output_folder
from reelforge.sources.stores import (
    empty_table,
    load_store,
    replace_store,
    load_or_build_store,
)
from reelforge.sources.tables import SCHEMAS, Tables, read_table
from reelforge.sources.versions import get_latest_version

HISTORY_SCHEMA = (
    "id bigint, valid_from date, valid_to date, original_title string, n_exports int"
)


class ExportFile(NamedTuple):
    """A dated export file."""

    day: date
    file_name: str


def list_exports(files: DataFrame) -> list[ExportFile]:
    """List the exports named in the ``export_file`` column, oldest first. There is at most one per day."""
    dated_files = evaluate_once(
        files.select("export_file").distinct(), "day", export_date(F.col("export_file"))
    )
    return sorted(
        ExportFile(row["day"], row["export_file"])
        for row in dated_files.dropna().collect()
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns, keeping only JSON objects with an integer id."""
    converters = {
        "id": integer_value,
        "original_title": string_value,
        "popularity": number_value,
        "adult": boolean_value,
        "video": boolean_value,
    }
    parsed = parse_json_objects(lines, F.col("line_text"))
    typed = parsed.withColumns(
        {
            name: convert(get_variant_field("payload", name))
            for name, convert in converters.items()
        }
    )
    return typed.filter("id IS NOT NULL").drop("line_text", "payload")


def _deduplicate_entries(lines: DataFrame) -> DataFrame:
    """Parse a single export and deduplicate by id, keeping the last line for each."""
    return last_per_key(
        parse_export_lines(lines.select("line_id", "line_text")), ["id"], "line_id"
    ).drop("line_id")


def _build_snapshot(lines: DataFrame, export: ExportFile | None) -> DataFrame:
    return _deduplicate_entries(
        lines.filter(F.col("export_file") == export.file_name)
        if export
        else lines.limit(0)
    )


def read_latest_snapshot(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest export in ``export_dir`` by parsed date, since file names don't sort chronologically."""
    paths = list_line_files(spark, export_dir)
    listing = spark.range(1).select(
        F.explode(F.lit(list(paths)).cast("array<string>")).alias("export_file")
    )
    latest = max(list_exports(listing), default=None)
    lines = (
        read_lines(spark, paths[latest.file_name])
        if latest
        else empty_table(spark, SCHEMAS["export_lines"])
    )
    return _deduplicate_entries(lines).withColumn(
        "export_date", F.lit(latest and latest.day).cast("date")
    )


def load_cached_export(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load the ``latest_export/`` table, rebuilding it only if the files in ``export_dir`` have changed."""
    label = fingerprint(spark, export_dir)
    return load_or_build_store(
        spark,
        f"{out_dir}/latest_export",
        label,
        lambda: read_latest_snapshot(spark, export_dir),
    )


def get_latest_export(tables: Tables) -> DataFrame:
    """Return the latest export's entries, from either the data folder or the cached ``latest_export/`` table."""
    latest = max(list_exports(tables["export_lines"]), default=None)
    if tables.out_dir and get_latest_version(
        tables.spark, f"{tables.out_dir}/latest_export"
    ):
        cached_export = load_store(tables.spark, f"{tables.out_dir}/latest_export")
        if not (
            latest
            and cached_export.filter(F.col("export_date") >= latest.day).isEmpty()
        ):
            return cached_export.drop("export_date")
    return _build_snapshot(tables["export_lines"], latest)


def load_latest_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load the latest gzip export in ``export_dir`` into the typed table ``latest_export/``.

    If ``export_dir`` is not given, the data folder's export lines are first staged as gzip files.
    """
    if export_dir is None:
        export_dir = new_scratch_path(spark)
        write_json_line_files(
            read_table(spark, data_dir, "export_lines"), "export_file", export_dir
        )
    return load_cached_export(spark, export_dir, resolve_output_folder(spark, out_dir))


def diff_export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids added, removed or renamed between the two latest exports. Only these need rematching."""
    lines = read_table(spark, data_dir, "export_lines")
    previous, latest = [None, None, *list_exports(lines)][-2:]
    old_snapshot = _build_snapshot(lines, previous).selectExpr(
        "id", "original_title AS old_title", "true AS in_old"
    )
    new_snapshot = _build_snapshot(lines, latest).selectExpr(
        "id", "original_title AS new_title", "true AS in_new"
    )
    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_title").eqNullSafe(F.col("new_title")), "renamed")
    )
    changes = old_snapshot.join(new_snapshot, "id", "full").select(
        "id", change_type.alias("change_type"), "old_title", "new_title"
    )
    return changes.filter("change_type IS NOT NULL")


def extend_history(
    history: DataFrame, lines: DataFrame, exports: list[ExportFile]
) -> DataFrame:
    """Merge ``exports`` into the history in one pass. They must be newer than all exports already applied.

    Uses gaps-and-islands: across consecutive exports, the export index minus the row number is constant.
    Open periods represent the preceding export (index -1). The window has at most one row per id and export.
    """
    export_index = literal_map(
        {export.file_name: i for i, export in enumerate(exports)}
    )[F.col("export_file")]
    export_dates = F.lit([export.day for export in exports])
    new_lines = lines.filter(
        F.col("export_file").isin([export.file_name for export in exports])
    )
    entries = last_per_key(
        parse_export_lines(new_lines.withColumn("no", export_index)),
        ["id", "no"],
        "line_id",
    )
    observations = entries.select(
        "id",
        "original_title",
        "no",
        F.get(export_dates, "no").alias("valid_from"),
        F.lit(1).alias("n"),
    )
    open_periods = history.filter("valid_to IS NULL").selectExpr(
        "id", "original_title", "-1", "valid_from", "n_exports"
    )
    island_id = F.col("no") - F.row_number().over(
        Window.partitionBy("id", "original_title").orderBy("no")
    )
    periods = (
        observations.union(open_periods)
        .withColumn("stretch", island_id)
        .groupBy("id", "original_title", "stretch")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(export_dates, F.max("no") + 1).alias("valid_to"),
            F.sum("n").cast("int").alias("n_exports"),
        )
    )
    return history.filter("valid_to IS NOT NULL").unionByName(periods.drop("stretch"))


def _history_label(exports: list[ExportFile]) -> str:
    return hashlib.sha256(
        " ".join(export.file_name for export in exports).encode()
    ).hexdigest()[:16]


def export_title_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``export_history/``, an SCD Type 2 table of each id's titles and their validity periods.

    Each stored version is labelled with the exports it covers, so only newer ones are applied.
    A late-arriving older export triggers a full rebuild.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/export_history"
    lines = read_table(spark, data_dir, "export_lines")
    exports = list_exports(lines)
    labels = [_history_label(exports[: i + 1]) for i in range(len(exports))]
    stored_version = get_latest_version(spark, path)
    n_applied = (
        labels.index(stored_version.label) + 1
        if stored_version and stored_version.label in labels
        else 0
    )
    history = (
        load_store(spark, path) if n_applied else empty_table(spark, HISTORY_SCHEMA)
    )
    if n_applied == len(exports):
        return history
    return replace_store(
        extend_history(history, lines, exports[n_applied:]), path, labels[-1]
    )


def expected_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch run date, report the previous day's export, whether it has landed, and the fallback file."""
    landed_files = select_downloaded_files(read_table(spark, data_dir, "local_files"))
    # The set is bounded at one entry per calendar day, regardless of the number of files.
    landed_dates = landed_files.agg(
        F.collect_set(export_date(F.col("file_name")))
    ).scalar()
    run_dates = (
        read_table(spark, data_dir, "responses")
        .select(F.col("run_at").cast("date").alias("run_date"))
        .distinct()
    )
    run_date = F.col("run_date")
    latest_landed_date = F.array_max(
        F.filter("landed_days", lambda day: day < run_date)
    )
    return run_dates.withColumn("landed_days", landed_dates).select(
        run_date,
        latest_export_filename(run_date).alias("export_file"),
        F.array_contains("landed_days", F.date_sub(run_date, 1)).alias("landed"),
        latest_export_filename(F.date_add(latest_landed_date, 1)).alias(
            "newest_landed"
        ),
    )
