"""Predict ratings, grosses and genres for titles where they are missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import floor_to_decade, parse_decimal, dollars
from reelforge.functions.text import split_comma_list, words
from reelforge.functions.variants import get_variant_text
from reelforge.operators.learning import cross_fit_regression, cross_fit_text_classes
from reelforge.plans.responses.linking import MISSING_VALUE
from reelforge.plans.responses.screening import get_first_valid_responses
from reelforge.sources.tables import read_table

# Prediction bounds, and defaults for when there is no training data. Grosses are on a natural log scale.
RATING_RANGE, DEFAULT_RATING = (1.0, 10.0), 5.5
LOG_GROSS_RANGE = (0.0, 42.0)
DEFAULT_LOG_GROSS = 14.0
PLAUSIBLE_YEAR_RANGE = (1870.0, 2100.0)


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return (
        F.when(value < bounds[0], bounds[0])
        .when(value > bounds[1], bounds[1])
        .otherwise(value)
    )


def _parse_leading_number(text: Column | str) -> Column:
    """Parse the leading number from strings such as ``94 min``, ``1999.0`` or ``12,345``."""
    return parse_decimal(
        F.regexp_extract(F.translate(text, ",", ""), r"\A[0-9]{1,15}(\.[0-9]+)?", 0)
    )


def _title_features() -> tuple[dict[str, Column], Column]:
    """Build numeric and categorical features from the catalogue columns."""
    year = _clamp(_parse_leading_number("start_year"), PLAUSIBLE_YEAR_RANGE)
    numeric = {
        "age": (year - 2000) / 25,
        "length": F.log1p(_parse_leading_number("runtime_minutes")) - 4.5,
    }
    attributes = {
        "type": F.col("title_type"),
        "adult": F.col("is_adult"),
        "decade": floor_to_decade(year).cast("string"),
    }
    categorical = F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in attributes.items())
    )
    return numeric, F.concat(
        categorical, F.coalesce(split_comma_list("genres"), F.array())
    )


def _clamp_prediction(bounds: tuple[float, float], default: float) -> Column:
    return _clamp(F.coalesce("prediction", F.lit(default)), bounds)


def predict_title_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every title's rating from catalogue features alone, training on the fetched ratings."""
    rating = parse_decimal(get_variant_text("payload", "imdbRating"))
    ratings = get_first_valid_responses(
        read_table(spark, data_dir, "responses"), "ratings", "tconst", rating=rating
    )
    numeric, categorical = _title_features()
    titles = read_table(spark, data_dir, "title_basics").withColumns(
        {**numeric, "categories": categorical}
    )
    examples = titles.select("tconst", "categories", *numeric).join(
        ratings, "tconst", "left"
    )
    examples = examples.withColumn("target", _clamp(F.col("rating"), RATING_RANGE))
    scored = cross_fit_regression(
        examples, "tconst", "target", list(numeric), "categories"
    )
    return scored.select(
        "tconst",
        "rating",
        _clamp_prediction(RATING_RANGE, DEFAULT_RATING).alias("predicted_rating"),
    )


def impute_domestic_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every fetched film's domestic gross, training on the log of the grosses reported in payloads."""
    payloads = get_first_valid_responses(
        read_table(spark, data_dir, "responses"),
        "ratings",
        "tconst",
        gross=F.nullif(dollars(get_variant_text("payload", "BoxOffice")), F.lit(0)),
        audience=F.log1p(
            _parse_leading_number(get_variant_text("payload", "imdbVotes"))
        )
        - 7,
        liking=_clamp(
            _parse_leading_number(get_variant_text("payload", "imdbRating")),
            RATING_RANGE,
        )
        - 6,
    )
    numeric, categorical = _title_features()
    films = read_table(spark, data_dir, "films").withColumns(
        {**numeric, "categories": categorical}
    )
    examples = films.select("tconst", "categories", *numeric).join(payloads, "tconst")
    examples = examples.withColumn("target", F.log("gross"))
    scored = cross_fit_regression(
        examples, "tconst", "target", [*numeric, "audience", "liking"], "categories"
    )
    predicted = F.exp(_clamp_prediction(LOG_GROSS_RANGE, DEFAULT_LOG_GROSS))
    return scored.select("tconst", "gross", predicted.alias("predicted_gross"))


def predict_genre_from_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every title with a fetched plot, training on titles that have catalogue genres."""
    plots = get_first_valid_responses(
        read_table(spark, data_dir, "responses"),
        "ratings",
        "tconst",
        plot=get_variant_text("payload", "Plot"),
    )
    titles = read_table(spark, data_dir, "title_basics")
    titles_with_plots = plots.filter(~F.col("plot").isin("", MISSING_VALUE)).join(
        titles, "tconst"
    )
    examples = titles_with_plots.select(
        "tconst",
        "genres",
        words("plot").alias("words"),
        F.array_distinct(split_comma_list("genres")).alias("labels"),
    )
    scored = cross_fit_text_classes(examples, "tconst", "words", "labels")
    return scored.selectExpr("tconst", "genres", "prediction AS predicted_genre")
