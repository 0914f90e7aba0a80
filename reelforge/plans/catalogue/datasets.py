"""Discover published dump files and identify those that still need to be downloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.paths import dataset_name, extract_url_path
from reelforge.operators.joins import flag_present
from reelforge.operators.pages import extract_links
from reelforge.plans.responses.screening import filter_successful
from reelforge.sources.scratch import materialise_if_large, resolve_output_folder
from reelforge.sources.stores import replace_store
from reelforge.sources.tables import read_table

DOWNLOAD_FOLDER = "/data/"
DUMP_LINK_SUFFIX = "gz"


def select_downloaded_files(local_files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each downloaded file, relative to the download folder."""
    path = F.col("file_path")
    relative_path = F.substr(path, F.lit(len(DOWNLOAD_FOLDER) + 1))
    return local_files.filter(path.startswith(DOWNLOAD_FOLDER)).select(
        relative_path.alias("file_name")
    )


def build_dataset_manifest(responses: DataFrame, local_files: DataFrame) -> DataFrame:
    """Return one row per dataset on the index pages, with its latest link and a ``landed`` flag if downloaded."""
    links = extract_links(
        filter_successful(responses, "index"), "body", ["seq"], DUMP_LINK_SUFFIX
    )
    latest_links = links.groupBy(dataset_name(F.col("href")).alias("dataset")).agg(
        F.max_by("href", F.struct("seq", "link_no")).alias("url")
    )
    manifest = materialise_if_large(
        latest_links.withColumn("file_name", extract_url_path(F.col("url")))
    )
    return flag_present(
        manifest, F.col("file_name"), select_downloaded_files(local_files), "landed"
    )


def find_missing_files(manifest: DataFrame) -> DataFrame:
    """Return the manifest files that have not been downloaded. File size and age are not checked."""
    return manifest.filter(~F.col("landed")).select("url", "file_name")


def discover_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the list of published dump files to ``manifest/`` and the missing ones to ``to_download/``."""
    out_dir = resolve_output_folder(spark, out_dir)
    datasets = build_dataset_manifest(
        read_table(spark, data_dir, "responses"),
        read_table(spark, data_dir, "local_files"),
    )
    manifest = replace_store(datasets, f"{out_dir}/manifest")
    replace_store(find_missing_files(manifest), f"{out_dir}/to_download")
    return manifest
