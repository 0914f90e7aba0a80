"""Identify local media files that are missing from the drive. A separate client performs the uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import four_digit_year
from reelforge.functions.paths import media_file_metadata
from reelforge.functions.text import match_form
from reelforge.operators.joins import lookup_first_match
from reelforge.operators.ranking import first_per_key
from reelforge.plans.media.drive import FOLDER_MIME_TYPE, ITEM_KEY_COLUMNS, find_items
from reelforge.sources.scratch import materialise, resolve_output_folder
from reelforge.sources.stores import load_store, replace_store
from reelforge.sources.tables import SCHEMAS, read_table

MEDIA_ROOT = "/media/"
UPLOAD_FOLDER = "media"
_FILM_PATH_PATTERN = rf"\A{MEDIA_ROOT}[^/]+/movies/([^/]+) \(([0-9]{{4}})\)/[^/]+\z"


def list_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``file_path`` of every file in the media library."""
    paths = read_table(spark, data_dir, "local_files").select("file_path")
    return paths.filter(F.col("file_path").startswith(MEDIA_ROOT))


def plan_sync(
    files: DataFrame, remote_items: DataFrame, folder_name: str = UPLOAD_FOLDER
) -> DataFrame:
    """Map each file to its existing drive item or, if missing, to the id of the upload folder ``folder_name``."""
    folders = remote_items.filter(
        ~F.col("trashed")
        & (F.col("item_name") == folder_name)
        & (F.col("mime_type") == FOLDER_MIME_TYPE)
    )
    folder_id = folders.selectExpr(
        "coalesce(min(struct(seq, item_id)).item_id, '')"
    ).scalar()
    is_missing = F.col("found").isNull()
    return find_items(
        files.withColumns(media_file_metadata(F.col("file_path"))), remote_items
    ).select(
        "file_path",
        *ITEM_KEY_COLUMNS,
        F.when(is_missing, "create").otherwise("exists").alias("action"),
        "found.item_id",
        F.when(is_missing, folder_id).alias("parent_id"),
    )


def plan_media_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``sync_plan/``, recording whether each local media file exists on the drive or must be created."""
    plan = plan_sync(
        list_media_files(spark, data_dir), read_table(spark, data_dir, "remote_items")
    )
    return replace_store(plan, f"{resolve_output_folder(spark, out_dir)}/sync_plan")


def _find_items_to_create(files: DataFrame, remote_items: DataFrame) -> DataFrame:
    """Build one item per name and type missing from ``remote_items``, with the first file path as ``origin_key``."""
    missing_files = first_per_key(
        plan_sync(files, remote_items).filter("action = 'create'"),
        ITEM_KEY_COLUMNS,
        "file_path",
    )
    # New ids are prefixed with the maximum existing id, so they sort after all existing ids and can't collide.
    max_item_id = remote_items.agg(F.max("item_id")).scalar()
    return missing_files.select(
        F.concat_ws(
            "-", max_item_id, F.sha2(F.to_json(F.struct(*ITEM_KEY_COLUMNS)), 256)
        ).alias("item_id"),
        *ITEM_KEY_COLUMNS,
        F.lit(False).alias("trashed"),
        "parent_id",
        F.lit("created").alias("origin"),
        F.col("file_path").alias("origin_key"),
    )


def apply_media_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the post-sync state to ``drive_catalogue/`` and this run's new files to ``to_upload/``.

    Items created by earlier runs are retained until they appear in the drive listing, so a rerun inserts nothing.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    remote_items = read_table(spark, data_dir, "remote_items")
    schema = f"{SCHEMAS['remote_items']}, origin string, origin_key string"
    previously_created = load_store(spark, f"{out_dir}/drive_catalogue", schema).filter(
        "origin = 'created'"
    )
    unlisted_items = previously_created.join(
        remote_items.filter("NOT trashed").select(*ITEM_KEY_COLUMNS).distinct(),
        list(ITEM_KEY_COLUMNS),
        "left_anti",
    )
    known_items = remote_items.withColumns(
        {"origin": F.lit("existing"), "origin_key": F.col("item_id")}
    ).unionByName(unlisted_items)
    new_items = materialise(
        _find_items_to_create(list_media_files(spark, data_dir), known_items)
    )
    # Write the catalogue last, so a retry after a failure between the two writes lists the same uploads.
    uploads = new_items.selectExpr(
        "origin_key AS file_path", "item_id", *ITEM_KEY_COLUMNS, "parent_id"
    )
    replace_store(uploads, f"{out_dir}/to_upload")
    catalogue = replace_store(
        known_items.unionByName(new_items, allowMissingColumns=True),
        f"{out_dir}/drive_catalogue",
    )
    return catalogue.select(
        "origin", "origin_key", *ITEM_KEY_COLUMNS, "parent_id", "trashed"
    )


def lookup_remote_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the drive folder id for each directory name in the local library, defaulting to an empty string."""
    directory = F.element_at(F.split("file_path", "/"), -2)
    local_folders = (
        list_media_files(spark, data_dir)
        .groupBy(directory.alias("item_name"))
        .agg(F.count("*").alias("n_files"))
    )
    matches = find_items(
        local_folders.withColumn("mime_type", F.lit(FOLDER_MIME_TYPE)),
        read_table(spark, data_dir, "remote_items"),
    )
    return matches.selectExpr(
        "item_name AS folder_name",
        "n_files",
        "n_matches",
        "coalesce(found.item_id, '') AS item_id",
    )


def match_media_to_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each movie file to a catalogue film by its folder's title and year, with a one-year tolerance."""
    path = F.col("file_path")
    files = (
        list_media_files(spark, data_dir)
        .filter(path.rlike(_FILM_PATH_PATTERN))
        .withColumns(
            {
                "folder_title": F.regexp_extract(path, _FILM_PATH_PATTERN, 1),
                "folder_year": F.regexp_extract(path, _FILM_PATH_PATTERN, 2).try_cast(
                    "int"
                ),
            }
        )
    )
    films = read_table(spark, data_dir, "films").withColumn(
        "shift", F.explode(F.lit([-1, 0, 1]))
    )
    candidates = films.select(
        match_form("primary_title").alias("form"),
        (four_digit_year(F.col("start_year")) + F.col("shift")).alias("folder_year"),
        F.abs("shift").alias("gap"),
        "tconst",
    ).filter("form <> ''")
    keyed_files = files.withColumn("form", match_form("folder_title"))
    matches = lookup_first_match(
        keyed_files, candidates, ["form", "folder_year"], ["gap", "tconst"]
    )
    return matches.selectExpr(
        "file_path",
        "folder_title",
        "folder_year",
        "found.tconst",
        "n_matches AS n_candidates",
    )
