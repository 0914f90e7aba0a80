import shutil

import pytest

from corpus_pipeline import STAGES, run
from reelforge.llm.secret_scan import REDACTION_MARKER
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    read_sample_records,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_pieces import REFERENCE_TOKENIZER
from tests.support import read_table_rows


def test_output_is_filtered_deduplicated_redacted_sampled_and_decodable(
    spark, sample_dir
):
    texts = {doc_id: text for doc_id, text, *_ in read_sample_records(sample_dir)}
    encoded = run(spark, sample_dir).collect()
    decoded = {row.doc_id: REFERENCE_TOKENIZER.decode(row.token_ids) for row in encoded}
    assert 0.25 * len(texts) < len(encoded) == len(decoded) < 0.5 * len(texts)
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in encoded)
    assert (
        sum(
            row["doc_id"] in decoded
            for row in read_table_rows(sample_dir, "labels")
            if not row["quality"]
        )
        <= 2
    )
    assert all(
        is_canonical
        for *_, is_canonical in brute_force_clusters(
            [(doc_id, texts[doc_id]) for doc_id in decoded]
        )
    )
    redacted = {doc_id for doc_id, text in decoded.items() if text != texts[doc_id]}
    assert redacted and redacted == {
        doc_id for doc_id in decoded if 'token = "' in texts[doc_id]
    }
    assert all(
        f'token = "{REDACTION_MARKER}"' in decoded[doc_id] for doc_id in redacted
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, sample_dir, name, stage
):
    docs = with_conflicting_columns(make_documents(spark, edge_case_records()))
    result = stage(spark, docs, sample_dir)
    if stage is STAGES[-1][1]:
        assert sort_records(result.select("doc_id").collect()) == sort_records(
            docs.select("doc_id").collect()
        )
    else:
        assert result.dtypes == docs.dtypes and set(result.collect()) <= set(
            docs.collect()
        )


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
