import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lodgelens.llm import hamming, jobs
from lodgelens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    get_physical_plan,
    random_text,
    read_sample_texts,
)
from tests.support import table, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def expected_groups(texts: dict[int, str | None]) -> list[tuple[int, str, int]]:
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sorted(texts.items())
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = reference_components(list(fingerprints), edges)
    return [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


@pytest.mark.parametrize("n_fingerprints", [1, 10**5, 10**8, 10**11])
def test_similar_fingerprints_always_share_a_selective_blocking_key(n_fingerprints):
    masks = hamming.block_masks(4, n_fingerprints)
    rng = random.Random(1)
    assert all(n_fingerprints / 2 ** mask.bit_count() <= 4 for mask in masks)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_slicing_skewed_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(hamming, "SLICE_FINGERPRINTS", 100)
    rng = random.Random(2)
    # These fingerprints all hash to one bucket but form many connected components.
    fingerprints = {-(1 << 40) + rng.getrandbits(22) for _ in range(450)}
    fingerprints |= {
        rng.getrandbits(63) ^ flipped_bits
        for _ in range(20)
        for flipped_bits in (0, 15, 31)
    }
    df = table(spark, "fingerprint long", [(value,) for value in fingerprints])
    edges = collect_tuples(hamming.find_near_duplicate_edges(df, 4))
    similar_pairs = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= 4
    ]
    assert set(edges) <= set(similar_pairs)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    df = table(spark, "fingerprint long", [(value,) for value in range(512)])
    edges = collect_tuples(hamming.find_near_duplicate_edges(df, 4))
    assert set(reference_components(range(512), edges).values()) == {0}
    assert len(edges) < 5 * 512


def test_edge_case_groups_match_brute_force(spark):
    original = random_text(1, 3000)
    texts = [
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
        original,
        f"{original} more",
        original.upper(),
    ]
    df = make_edge_case_documents(spark, texts, "fingerprint", "component")
    expected = expected_groups(dict(enumerate(texts)))
    assert expected[-1][2] == expected[-2][2] == len(texts) - 3
    actual = collect_tuples(
        near_duplicate_groups(df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [(None, *expected[-1][1:]), *expected, expected[-1], expected[-1]]


def test_keeps_exactly_one_row_per_group(spark):
    df = make_edge_case_documents(
        spark, [None, " ", "a b", "A  B", random_text(3, 80)], "fingerprint"
    )
    null_id_df = table(spark, "doc_id long, text string", [(None, "alone")] * 2)
    deduplicated_df = drop_near_duplicates(
        df.unionByName(null_id_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [(None,), (0,), (2,), (4,)]
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_avoids_shuffling_texts_when_retained_rows_are_unique(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, ["a b", "A  B", random_text(3, 80)])
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert collect_tuples(deduplicated_df, "doc_id") == [(0,), (2,)]


def test_job_groups_match_brute_force(spark, sample_data):
    result_df = jobs.simhash_groups(spark, str(sample_data / "sf0.001"))
    expected = expected_groups(read_sample_texts(sample_data / "sf0.001"))
    assert (
        collect_tuples(result_df, "doc_id", "fingerprint", "component_id") == expected
    )
