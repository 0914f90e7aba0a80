"""Pipeline stages from raw documents to token ids. All but the last preserve their input columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.mixing import mix_to_targets
from reelforge.llm.near_duplicates import drop_near_duplicates
from reelforge.llm.pieces import PieceTokenizer
from reelforge.llm.queries import (
    MIN_QUALITY,
    MIN_SECRET_SCORE,
    MIX_KEEP_SHARE,
    MIX_TARGETS,
    train_quality_classifier,
)
from reelforge.llm.secret_examples import generate_synthetic_findings
from reelforge.llm.secret_scan import train_secret_forest
from reelforge.llm.tables import read_documents, checkpoint_to_parquet, row_as_struct
from reelforge.llm.topics import with_topics

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects; null and empty texts are scored like any other."""
    return docs.filter(
        train_quality_classifier(spark, docs, data_dir).score("text") >= MIN_QUALITY
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per group; texts without words match only as duplicate rows."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` where the text changed. All rows are kept; null stays null."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    redacted_text = forest.redacted(F.col("text"), F.col("source"), MIN_SECRET_SCORE)
    rows = docs.select(row_as_struct(docs), redacted_text.alias("clean"))
    n_chars = F.expr("IF(clean <=> row.text, row.n_chars, length(clean))")
    updated_row = (
        F.col("row").withField("n_chars", n_chars).withField("text", F.col("clean"))
    )
    return rows.select(updated_row.alias("row")).select("row.*")


def sample_to_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target mix of sources, languages and topics; null is its own source or language."""
    rows = docs.select(
        row_as_struct(docs).alias("document"), "doc_id", "text", "source", "lang"
    )
    docs_with_topics = with_topics(rows, keep=["document", "doc_id", "source", "lang"])
    return (
        mix_to_targets(docs_with_topics, MIX_TARGETS, MIX_KEEP_SHARE)
        .filter("sampled")
        .select("document.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and a round-trip check flag; a null text is treated as empty."""
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        PieceTokenizer(spark).encode_checked("text").alias("pieces"),
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(pieces.token_ids)) AS n_tokens",
        "pieces.*",
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run ``stages`` over the documents in order, checkpointing each result to Parquet."""
    docs = read_documents(spark, data_dir)
    for _, stage in stages:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
    return docs
