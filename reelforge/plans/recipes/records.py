"""Parse recipe lines into nested records and aggregate ingredient usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import parse_digits
from reelforge.functions.text import ascii_lower
from reelforge.operators.documents import parse_json_column, to_json_records
from reelforge.operators.ranking import last_per_key
from reelforge.operators.reshape import split_fields
from reelforge.session import run_concurrently
from reelforge.sources.json_files import publish_json_lines
from reelforge.sources.lines import (
    read_lines,
    read_numbered_lines,
    write_numbered_lines,
)
from reelforge.sources.scratch import (
    new_scratch_path,
    materialise_if_large,
    resolve_output_folder,
)
from reelforge.sources.stores import replace_store
from reelforge.sources.tables import read_table

SEPARATOR = "|"
FIELDS = ("recipe_id", "recipe_name", "ingredients2")
INGREDIENTS_TYPE = "array<struct<title: string, quantity: string>>"


def parse_recipes(lines: DataFrame) -> DataFrame:
    """Parse lines into ``recipe_id``, ``recipe_name`` and ``ingredients``, flagging valid rows as ``good``."""
    fields = split_fields(lines, "line_text", SEPARATOR, FIELDS).withColumn(
        "recipe_id", parse_digits(F.trim("recipe_id"))
    )
    parsed = parse_json_column(
        fields, F.col("ingredients2"), INGREDIENTS_TYPE, "ingredients"
    ).drop("ingredients2")
    has_valid_ingredients = F.forall(
        "ingredients", lambda ingredient: ingredient.isNotNull()
    ).eqNullSafe(True)
    return parsed.withColumn(
        "good", F.col("recipe_id").isNotNull() & has_valid_ingredients
    )


def recipes_to_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse the files in ``text_dir``, writing valid lines to ``recipes_json/`` and invalid ones to ``bad_recipes/``.

    If ``text_dir`` is omitted, the recipe lines in ``data_dir`` are first staged as text files.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if text_dir is None:
        staging_path = new_scratch_path(spark)
        write_numbered_lines(read_table(spark, data_dir, "recipe_lines"), staging_path)
        lines = read_numbered_lines(spark, staging_path)
    else:
        lines = read_lines(spark, text_dir)
    parsed = materialise_if_large(parse_recipes(lines))
    valid = parsed.filter("good").select(
        "line_id", "recipe_id", "recipe_name", "ingredients"
    )
    records = to_json_records(
        valid, ["recipe_id", "recipe_name", F.col("ingredients").alias("ingredients2")]
    )
    is_blank_or_header = F.regexp_replace(F.concat_ws("", "line_text"), r"\s", "").isin(
        "", SEPARATOR.join(FIELDS)
    )
    invalid = parsed.filter(~F.col("good") & ~is_blank_or_header).select(*lines.columns)
    run_concurrently(
        spark,
        lambda: publish_json_lines(records, "record_json", f"{out_dir}/recipes_json"),
        lambda: replace_store(invalid, f"{out_dir}/bad_recipes"),
    )
    return records


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingredient's usage counts and most common quantity across the latest version of every recipe."""
    lines = parse_recipes(read_table(spark, data_dir, "recipe_lines")).filter("good")
    recipes = last_per_key(
        lines.select("recipe_id", "line_id", "ingredients"), ["recipe_id"], "line_id"
    )
    mentions = (
        materialise_if_large(recipes)
        .select("recipe_id", F.inline("ingredients"))
        .withColumn(
            "ingredient", F.trim(F.regexp_replace(ascii_lower("title"), " {2,}", " "))
        )
        .filter("ingredient <> ''")
    )
    quantity_counts = mentions.groupBy("ingredient", "quantity").agg(
        F.count("*").alias("n")
    )
    usage = quantity_counts.groupBy("ingredient").agg(
        F.expr("sum(n) AS n_mentions"),
        F.expr("sum(IF(quantity IS NULL, n, 0)) AS n_without_quantity"),
        F.expr("min(struct(quantity IS NULL, -n, quantity)).quantity AS top_quantity"),
    )
    recipe_counts = mentions.groupBy("ingredient").agg(
        F.count_distinct("recipe_id").alias("n_recipes")
    )
    return usage.join(recipe_counts, "ingredient").select(
        "ingredient", "n_mentions", "n_recipes", "n_without_quantity", "top_quantity"
    )
