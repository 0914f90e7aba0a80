"""Queries on the cloud drive listing. Items are looked up by name and MIME type but identified by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.graph import resolve_parent_chains
from reelforge.operators.joins import lookup_first_match
from reelforge.sources.tables import read_table

FOLDER_MIME_TYPE = "application/vnd.google-apps.folder"
ITEM_KEY_COLUMNS = ("item_name", "mime_type")


def find_items(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Look up non-trashed items by name and MIME type, adding ``found`` (the first listed match) and ``n_matches``."""
    return lookup_first_match(
        requests,
        items.filter("NOT trashed"),
        ITEM_KEY_COLUMNS,
        ["seq", "item_id", "parent_id"],
    )


def duplicate_remote_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate drive files that lookups never return because an earlier item has the same name and type."""
    files = read_table(spark, data_dir, "remote_items").filter(
        ~F.col("trashed") & (F.col("mime_type") != FOLDER_MIME_TYPE)
    )
    duplicates = find_items(files, files).filter("item_id <> found.item_id")
    return duplicates.selectExpr(
        "item_id",
        *ITEM_KEY_COLUMNS,
        "found.item_id AS kept_id",
        "parent_id <=> found.parent_id AS same_folder"
    )


def resolve_remote_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each drive item's full path, flagging items with trashed, missing or cyclic ancestors."""
    nodes = read_table(spark, data_dir, "remote_items").selectExpr(
        "item_id AS id",
        "parent_id AS parent",
        "item_name AS name",
        "coalesce(trashed, false) AS flag",
    )
    return resolve_parent_chains(nodes).selectExpr(
        "id AS item_id",
        "CASE WHEN top IS NULL THEN 'cycle' WHEN dangling THEN 'orphaned' ELSE 'rooted' END AS chain_state",
        "top AS top_id",
        "depth",
        "path AS full_path",
        "flag AS in_trash",
    )
