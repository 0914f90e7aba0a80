"""Cross-fitted models that produce an out-of-fold prediction for every row.

Folds are assigned by hashing the row key, so they are deterministic across runs and task retries.
Only the regression coefficients, which are fixed in number, are collected from the executors.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all
from reelforge.operators.joins import salted_join
from reelforge.session import map_concurrently
from reelforge.sources.scratch import materialise

FOLDS = 5

CATEGORY_FEATURES = 512

# Ridge penalty expressed as an equivalent row count, so regularisation weakens as the training set grows.
PRIOR_ROWS = 5.0


def with_fold(df: DataFrame, key_col: str) -> DataFrame:
    """Add a ``fold`` column that assigns each row to a holdout fold by hashing ``key_col``."""
    return df.withColumn("fold", F.pmod(F.xxhash64(key_col), F.lit(FOLDS)).cast("int"))


def cross_fit_regression(
    df: DataFrame,
    key_col: str,
    label_col: str,
    numeric_cols: Sequence[str],
    categories_col: str,
) -> DataFrame:
    """Add an out-of-fold ridge regression ``prediction`` of ``label_col``, or null if there is no training data.

    ``numeric_cols`` should be centred and roughly unit-scaled; nulls get a missing-value indicator feature.
    ``categories_col`` is an array of strings.
    """
    missing_indicators = (
        F.when(F.col(name).isNull(), f"no {name}") for name in numeric_cols
    )
    tokens = F.array_compact(
        F.concat(F.coalesce(categories_col, F.array()), F.array(*missing_indicators))
    )
    prepared_df = materialise(
        with_fold(df, key_col)
        .withColumn(categories_col, tokens)
        .fillna(0.0, list(numeric_cols))
    )
    hasher = HashingTF(
        inputCol=categories_col,
        outputCol="_hashed",
        numFeatures=CATEGORY_FEATURES,
        binary=True,
    )
    hashed_df = hasher.transform(prepared_df)
    features_df = VectorAssembler(
        inputCols=[*numeric_cols, "_hashed"], outputCol="_features"
    ).transform(hashed_df)
    labelled_counts = dict(
        prepared_df.groupBy("fold").agg(F.count(label_col)).collect()
    )

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = features_df.filter(F.col("fold") == fold)
        n_training = sum(labelled_counts.values()) - labelled_counts.get(fold, 0)
        if not n_training:
            return holdout_df.withColumn("prediction", F.lit(None).cast("double"))
        ridge = LinearRegression(
            featuresCol="_features",
            labelCol=label_col,
            regParam=PRIOR_ROWS / n_training,
            standardization=False,
            solver="normal",
        )
        return ridge.fit(
            features_df.filter(f"fold <> {fold} AND {label_col} IS NOT NULL")
        ).transform(holdout_df)

    predictions_by_fold = map_concurrently(df.sparkSession, predict_fold, range(FOLDS))
    return union_all(predictions_by_fold.values()).select(*df.columns, "prediction")


def _sum_over_other_folds(weighted_df: DataFrame, *group_cols: str) -> DataFrame:
    """For each fold, sum each group's ``weight`` across all other folds."""
    fold_totals_df = weighted_df.groupBy("fold", *group_cols).agg(
        F.sum("weight").alias("weight")
    )
    out_of_fold_df = fold_totals_df.withColumn(
        "fold", F.explode(F.array_remove(F.lit(list(range(FOLDS))), F.col("fold")))
    )
    return out_of_fold_df.groupBy("fold", *group_cols).agg(
        F.sum("weight").alias("weight")
    )


def cross_fit_text_classes(
    df: DataFrame, key_col: str, words_col: str, labels_col: str
) -> DataFrame:
    """Add an out-of-fold naive Bayes class ``prediction`` from ``words_col``, or null if there is no training data.

    ``labels_col`` is an array of classes, among which the row's weight is split evenly. The model is a
    table of counts by fold, class and word, so no class or word is dropped. With add-one smoothing, a
    word unseen in a class contributes zero to the joined sum and needs no row in that table.
    """
    prepared_df = materialise(with_fold(df, key_col))
    documents_df = prepared_df.select(
        F.col(key_col).alias("key"),
        "fold",
        F.coalesce(words_col, F.array()).alias("words"),
        labels_col,
    )
    vocab_size = max(documents_df.select(F.explode("words")).distinct().count(), 1)
    examples_df = documents_df.select(
        "fold",
        "words",
        F.explode(labels_col).alias("class"),
        (1 / F.size(labels_col)).alias("weight"),
    )
    word_counts_df = materialise(
        _sum_over_other_folds(
            examples_df.withColumn("word", F.explode("words")), "class", "word"
        )
    )
    word_totals_df = word_counts_df.groupBy("fold", "class").agg(
        F.sum("weight").alias("n_class_words")
    )
    class_stats_df = materialise(
        _sum_over_other_folds(examples_df, "class").join(
            word_totals_df, ["fold", "class"], "left"
        )
    )

    tokens_df = documents_df.select("key", "fold", F.explode("words").alias("word"))
    word_terms_df = salted_join(tokens_df, word_counts_df, ["fold", "word"]).selectExpr(
        "key", "class", "log1p(weight) AS term"
    )
    class_terms_df = salted_join(
        documents_df.selectExpr("key", "fold", "size(words) AS n_words"),
        class_stats_df,
        "fold",
    ).selectExpr(
        "key",
        "class",
        f"ln(weight) - n_words * ln(coalesce(n_class_words, 0) + {vocab_size}) AS term",
    )
    # Sum as decimals so that scores don't depend on row order.
    scores_df = (
        word_terms_df.union(class_terms_df)
        .groupBy("key", "class")
        .agg(F.expr("sum(term::decimal(24, 9)) AS score"))
    )
    predictions_df = scores_df.groupBy(F.col("key").alias(key_col)).agg(
        F.expr("min(struct(-score, class)).class AS prediction")
    )
    return prepared_df.join(predictions_df, key_col, "left").select(
        *df.columns, "prediction"
    )
