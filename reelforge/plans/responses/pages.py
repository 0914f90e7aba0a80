"""Extract the content of landed HTML pages into long-format tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.paths import url_matches_key, landed_stem
from reelforge.operators.pages import (
    extract_labelled_pairs,
    extract_links,
    extract_section_pairs,
    extract_tables,
)
from reelforge.plans.responses.screening import filter_successful
from reelforge.sources.scratch import repartition_if_small
from reelforge.sources.tables import read_table

# Section markers on a box-office page, link text embedded in a fact's value, and an advert to ignore.
TOTALS_HEADING = "All Releases"
FACTS_ANCHOR = "Earliest Release Date"
FACT_CAPTIONS = {"Domestic Distributor": "See full company information"}
IGNORED_FACTS = ("IMDbPro",)


def _read_pages(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    return repartition_if_small(
        filter_successful(read_table(spark, data_dir, "responses"), *sources), "seq"
    )


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the landed index and box-office pages."""
    links = extract_links(
        _read_pages(spark, data_dir, "index", "boxoffice"),
        "body",
        ["seq", "source_name"],
    )
    return links.select("seq", "link_no", "source_name", "href")


def extract_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from the box-office pages, labelled by column header."""
    return extract_tables(_read_pages(spark, data_dir, "boxoffice"), "body", ["seq"])


def extract_release_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled gross totals from each box-office page."""
    return extract_section_pairs(
        _read_pages(spark, data_dir, "boxoffice"), "body", ["seq"], TOTALS_HEADING
    )


def extract_page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean labelled facts, such as distributor and budget, from each box-office page."""
    pages = _read_pages(spark, data_dir, "boxoffice")
    return extract_labelled_pairs(
        pages, "body", ["seq"], FACTS_ANCHOR, FACT_CAPTIONS, IGNORED_FACTS
    )


def audit_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find box-office pages whose final URL doesn't match the requested title, making their tables unreliable."""
    url = F.col("final_url")
    pages = filter_successful(read_table(spark, data_dir, "responses"), "boxoffice")
    redirected = pages.filter(~url_matches_key(url, F.col("request_key")))
    return redirected.select(
        "seq", "request_key", url, landed_stem(url).alias("landed_stem")
    )
