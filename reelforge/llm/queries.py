"""Queries that run each operator over the full tables in a data directory and return one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.block_search import build_block_index, quantise, search_top_k
from reelforge.llm.compression_quality import (
    CompressionClassifier,
    train_compression_classifier,
)
from reelforge.llm.licenses import scan_licenses
from reelforge.llm.mixing import mix_to_targets
from reelforge.llm.near_duplicates import near_duplicate_groups
from reelforge.llm.notices import LICENSE_NAMES
from reelforge.llm.pieces import PieceTokenizer
from reelforge.llm.quality_rules import apply_quality_rules, fit_log_ratio_weights
from reelforge.llm.repeats import remove_repeated_passages
from reelforge.llm.secret_examples import generate_synthetic_findings
from reelforge.llm.secret_scan import scan_secrets, train_secret_forest
from reelforge.llm.suffix_tree import score_with_suffix_tree
from reelforge.llm.tables import (
    assign_fold,
    sample_by_label,
    read_corpus_table,
    read_documents,
)
from reelforge.llm.topics import with_topics

MIN_QUALITY = 0.7
MIN_SECRET_SCORE = 0.5

# Maximum number of documents labelled good to sample as the trusted set for the quality rules.
MAX_TRUSTED_DOCUMENTS = 20_000

# The mix retains half of the tokens. Sources are rebalanced most strongly so that no single source dominates.
MIX_TARGETS = {"topic": 0.7, "lang": 0.7, "source": 0.5}
MIX_KEEP_SHARE = 0.5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate passages of at least 200 bytes, and hash the remaining content."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded_df = PieceTokenizer(spark).round_trip(read_documents(spark, data_dir))
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the documents."""
    return score_with_suffix_tree(
        read_documents(spark, data_dir), held_out=assign_fold("doc_id", 10) == 0
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return search_top_k(
        build_block_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def _join_distinct_labels(matches_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact licence name match positions, all detected licences and the highest similarity."""
    license_names = [notice.wording for notice in LICENSE_NAMES]
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.withColumn(
        "named", F.filter("matches", lambda match: match.wording.isin(license_names))
    ).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        _join_distinct_labels("named").alias("base_labels"),
        _join_distinct_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance by source, language and topic, returning each document's sampling probability and selection flag."""
    metadata_df = with_topics(
        read_documents(spark, data_dir), keep=["doc_id", "source", "lang"]
    )
    return mix_to_targets(metadata_df, MIX_TARGETS, MIX_KEEP_SHARE)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate credential count and the locations of predicted secrets, omitting their text."""
    scanned_df = scan_secrets(
        read_documents(spark, data_dir),
        train_secret_forest(generate_synthetic_findings(spark)),
    )
    secrets_expr = f"filter(findings, one -> one.score >= {MIN_SECRET_SCORE})"
    return scanned_df.selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_candidates",
        f"bigint(size({secrets_expr})) AS n_secrets",
        "coalesce(array_max(findings.score), 0D) AS score",
        f"transform({secrets_expr}, one -> struct(one.start, one.stop, one.rule, one.score)) AS secrets",
    )


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> CompressionClassifier:
    """Train the classifier on 75% of the labels, holding out the rest for evaluation."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return train_compression_classifier(
        docs, labels_df.filter(assign_fold("doc_id", 4) != 2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_documents(spark, data_dir)
    score = train_quality_classifier(spark, docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id",
        assign_fold("doc_id", 4).eqNullSafe(2).alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, log ratio against documents labelled good, and pass/fail flag."""
    docs = read_documents(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    trusted_df = sample_by_label(
        docs, labels_df, quality=1, max_rows=MAX_TRUSTED_DOCUMENTS
    )
    return apply_quality_rules(docs, fit_log_ratio_weights(trusted_df, docs))
