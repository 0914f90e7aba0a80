import random
from itertools import combinations

import numpy as np
import pytest

from reelforge.llm import near_duplicates as linking
from reelforge.llm import set_tiles
from reelforge.llm.circulant import CirculantMinHash
from reelforge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from reelforge.llm.queries import near_duplicates
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    prose,
    read_sample_records,
    with_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return (
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_near_duplicate(left, right):
    return bool(left) and 7 * len(left & right) >= 3 * (len(left) + len(right))


def brute_force_clusters(records):
    shingle_sets = [shingles(record[1]) for record in records]
    clusters = [{i} for i in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        if clusters[a] is not clusters[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            clusters[a] |= clusters[b]
            for member in clusters[a]:
                clusters[member] = clusters[a]
    for (doc_id, *_), doc_shingles, cluster in zip(records, shingle_sets, clusters):
        min_doc_id = min(
            (records[i][0] for i in cluster if records[i][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def apply_edits(text, n_edits, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(50, 5)
    hashes = np.random.default_rng(0).integers(0, 2**63, (40, 400), np.uint64)
    agreement = [
        np.mean(minhash.signature(row[:350]) == minhash.signature(row[50:]))
        for row in hashes
    ]
    assert np.mean(agreement) == pytest.approx(0.75, abs=0.02)


def test_thresholds_chains_large_clusters_and_templates_match_brute_force(
    spark, as_if_large
):
    words = prose("chain", 900).split()
    passage = prose("passage", 80)
    texts = [" ".join(words[i : i + 104]) for i in range(0, 600, 12)]
    texts += [
        prose("edge", 104),
        prose("edge", 79),
        prose("other edge", 104),
        prose("other edge", 78),
    ]
    texts += [apply_edits(prose("crowd", 150), seed % 7, seed) for seed in range(150)]
    texts += [f"{passage} {prose(seed, 5 + seed % 25)}" for seed in range(100)]
    texts += ["Two words", "two\nWORDS ", "two words more", "ÉA", "éa"]
    random.Random(0).shuffle(texts)
    records = list(enumerate(texts))
    assert sort_records(
        near_duplicate_groups(make_documents(spark, records)).collect()
    ) == sort_records(brute_force_clusters(records))


def test_prefix_filter_keeps_all_links_and_skips_same_component_pairs(spark):
    rng = random.Random(1)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(120)]
    shingle_sets += [
        {*range(100, 180), *range(i * 1000, i * 1000 + 20)} for i in range(1, 50)
    ]
    rows = [
        (i, i // 3, list(shingle_set)) for i, shingle_set in enumerate(shingle_sets)
    ]
    df = spark.createDataFrame(rows, "node long, leader long, shingles array<long>")
    prefixes = linking._build_prefix_index(df, SimilarityConfig())
    pairs = {
        tuple(sorted(pair))
        for pair in linking._cross_component_candidates(
            prefixes, SimilarityConfig()
        ).collect()
    }
    cross_pairs = {(a, b) for a, b in combinations(range(120), 2) if a // 3 != b // 3}
    assert (
        {
            (a, b)
            for a, b in cross_pairs
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        }
        <= pairs
        <= cross_pairs
    )


def test_hot_bucket_with_few_links_avoids_pair_explosion(spark, monkeypatch):
    records = [(seed, apply_edits(prose("crowd", 150), 3, seed)) for seed in range(400)]
    original_confirm = linking._confirm
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(linking, "_confirm", confirm_spy)
    monkeypatch.setattr(set_tiles, "BLOCK_MEMBERS", 50)
    assert sort_records(
        near_duplicate_groups(make_documents(spark, records)).collect()
    ) == sort_records(brute_force_clusters(records))
    assert sum(pair_counts) < linking.PAIRS_PER_NODE * len(records)


def test_tiles_find_isolated_links_and_skip_pairs_within_largest_component(
    spark, monkeypatch
):
    monkeypatch.setattr(set_tiles, "BLOCK_MEMBERS", 4)
    # The similarity of nodes 2n and 2n + 1 is exactly at the threshold for even n and just below it for odd n.
    sizes = {
        node: 2000 if node % 2 == 0 else 1500 - node // 2 % 2 for node in range(60)
    }
    leaders = {node: 0 if node < 40 and node % 2 == 0 else node for node in sizes}
    rows = [
        (1, node, leaders[node], n, [node // 2 * 2000 + i for i in range(n)])
        for node, n in sizes.items()
    ]
    df = spark.createDataFrame(
        rows, "bucket long, node long, leader long, size long, shingles array<long>"
    )
    members = df.drop("shingles")
    shingle_sets = df.select("node", "shingles")
    links = set_tiles.find_links_within_buckets(
        members, shingle_sets, SimilarityConfig().is_reached
    ).collect()
    assert {tuple(sorted(link)) for link in links} == {
        (leaders[node], node + 1) for node in range(0, 60, 4)
    }
    assert (
        set_tiles._assign_blocks(members)
        .filter("leader = 0 AND block < n_partners")
        .isEmpty()
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    records = [
        *edge_case_records(),
        (9, prose("no id", 80)),
        (10, prose("long", 140_000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, records))
    assert sort_records(near_duplicate_groups(docs).collect()) == sort_records(
        brute_force_clusters(records)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (doc_id,) for doc_id in (1, 2, 3, None, 4, 5, 5, 6, 7, -8, 9, 2**63 - 1)
    ]
    assert sort_records(deduplicated.select("doc_id").collect()) == sort_records(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    assert sort_records(near_duplicates(spark, sample_dir).collect()) == sort_records(
        brute_force_clusters(read_sample_records(sample_dir))
    )
