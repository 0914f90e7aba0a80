"""Data quality checks on the dumps: referential integrity, duplicate keys, cardinality and key skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_comma_list
from reelforge.operators.columns import nullify_tokens, union_all
from reelforge.operators.joins import join_summary
from reelforge.operators.profiling import describe_columns
from reelforge.sources.tables import DUMPS, NULL_MARKER, Tables, read_table

# Maps each foreign key in the dumps to the column it references.
FOREIGN_KEYS = {
    "name_basics.known_for_titles": "title_basics.tconst",
    "title_akas.title_id": "title_basics.tconst",
    "title_episode.tconst": "title_basics.tconst",
    "title_episode.parent_tconst": "title_basics.tconst",
    "title_principals.tconst": "title_basics.tconst",
    "title_principals.nconst": "name_basics.nconst",
}
LIST_COLUMNS = ("known_for_titles",)
PERSON_COLUMNS = ("birth_year", "death_year", "primary_name", "primary_profession")

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

SKEW_PRONE_COLUMNS = (
    "title_principals.nconst",
    "title_episode.parent_tconst",
    "title_akas.title_id",
    "responses.request_key",
)
# This many counters keeps the estimation error under 0.1% of the row count, so a 0.75% threshold
# reports every value with at least 1% of the rows and none with less than 0.5%.
FREQUENCY_COUNTERS = 10_000
HOT_KEY_MIN_SHARE = 0.0075


def _select_column_values(tables: Tables, qualified_name: str) -> DataFrame:
    """Select ``table.column`` as ``value``. List columns are exploded, and a missing list yields one null."""
    table, column = qualified_name.split(".")
    value = (
        F.explode_outer(split_comma_list(column))
        if column in LIST_COLUMNS
        else F.col(column)
    )
    return tables[table].select(value.alias("value"))


def _audit_foreign_key(
    name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    key_counts_df = child_df.groupBy("value").agg(F.count("*").alias("n"))
    joined_df = key_counts_df.join(
        parent_df.distinct().withColumn("found", F.lit(True)), "value", "left"
    )
    return joined_df.selectExpr(
        f"'{name}' AS reference_name",
        "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_null",
        "coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS n_references",
        "coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND found IS NULL), 0) AS n_dangling",
        "count(value) FILTER (WHERE found IS NULL) AS n_dangling_keys",
    )


def audit_dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling foreign keys in the dumps, which inner joins would silently drop."""
    tables = Tables(spark, data_dir)
    return union_all(
        _audit_foreign_key(
            name,
            _select_column_values(tables, name),
            _select_column_values(tables, target),
        )
        for name, target in FOREIGN_KEYS.items()
    )


def audit_repeated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate person keys, distinguishing harmless duplicates from conflicts that fan out the view."""
    names_df = read_table(spark, data_dir, "name_basics")
    duplicate_keys_df = (
        names_df.groupBy("nconst").count().filter("count > 1").select("nconst")
    )
    row_counts_df = (
        join_summary(names_df, duplicate_keys_df, "nconst", "left_semi")
        .groupBy(*names_df.columns)
        .count()
    )
    variants_df = row_counts_df.groupBy("nconst", *PERSON_COLUMNS).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_lists")
    )
    conflicts_sql = ", ".join(
        f"IF(min(struct({name})) = max(struct({name})), NULL, '{name}')"
        for name in PERSON_COLUMNS
    )
    duplicate_kind = (
        F.when(F.count("*") > 1, "conflict")
        .when(F.sum("n_lists") > 1, "lists_differ")
        .otherwise("copies")
    )
    return variants_df.groupBy("nconst").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_lists").alias("n_distinct"),
        F.count("*").alias("n_people"),
        duplicate_kind.alias("kind"),
        F.expr(f"array_compact(array({conflicts_sql}))").alias("conflicting_columns"),
    )


def _estimate_cardinalities(table: str, dump_df: DataFrame) -> DataFrame:
    metrics = {
        column: {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({column}, {HLL_PRECISION}))",
        }
        for column in dump_df.columns
    }
    return describe_columns(dump_df, metrics).select(
        F.lit(table).alias("table_name"), "*"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every dump column in a single scan that shuffles only sketches."""
    return union_all(
        _estimate_cardinalities(table, read_table(spark, data_dir, table))
        for table in DUMPS
    )


def _find_hot_keys(name: str, values_df: DataFrame) -> DataFrame:
    non_null_df = nullify_tokens(values_df, [NULL_MARKER, ""]).dropna()
    top_k_df = non_null_df.selectExpr(
        "count(*) AS n_values",
        f"approx_top_k(value, {round(2 / HOT_KEY_MIN_SHARE)}, {FREQUENCY_COUNTERS}) AS top",
    )
    hot_keys_df = top_k_df.selectExpr("n_values", "inline(top)").filter(
        F.col("count") >= F.col("n_values") * HOT_KEY_MIN_SHARE
    )
    return hot_keys_df.selectExpr(
        f"'{name}' AS column_name",
        "item AS key_value",
        "n_values",
        "count AS approx_rows",
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot person, series, title and request keys using a frequent-items sketch."""
    tables = Tables(spark, data_dir)
    return union_all(
        _find_hot_keys(name, _select_column_values(tables, name))
        for name in SKEW_PRONE_COLUMNS
    )
