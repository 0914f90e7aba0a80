"""Convert raw documents to training token ids: filter, deduplicate, redact, mix and encode."""

from pyspark.sql import DataFrame, SparkSession

from reelforge.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("minhash_near_dedup", stages.keep_one_of_near_copies),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.sample_to_mix),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build encoded training documents from the ``documents`` and ``labels`` tables in ``sf_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES)
