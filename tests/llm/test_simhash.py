"""Tests comparing SimHash fingerprints, BK-tree search and near-duplicate groups with brute-force results."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.building import make_df
from tests.comparing import collect_tuples, sample_dir
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_text,
    make_documents_with_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.bk_tree import BkForest, build_forest
from tillroll.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tillroll.llm.spanning import ForestSearch, find_spanning_edges


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def find_pairs_within_radius(fingerprints, radius=4):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius).tolist()


def make_clustered_fingerprints(rng, count):
    centres = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 7)))
        for _ in range(count)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_forest_search_matches_brute_force_per_key(radius):
    fingerprints = np.array(
        make_clustered_fingerprints(random.Random(radius), 1_500), np.uint64
    )
    keys = np.arange(len(fingerprints)) % 2
    forest = build_forest(keys, fingerprints)
    batches = forest.search(keys, fingerprints, radius)
    matches = [
        pair
        for queries, nodes in batches
        for pair in zip(queries, forest.fingerprints[nodes])
    ]
    assert sorted(matches) == [
        (a, fingerprints[b])
        for a, b in find_pairs_within_radius(fingerprints, radius)
        if keys[a] == keys[b]
    ]


@pytest.mark.parametrize(
    "count, tables", [(0, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_at_least_one_block_mask_excludes_any_four_differing_bits(count, tables):
    rng = random.Random(1)
    masks = block_masks(count, 4)
    assert len(masks) == tables
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def components_from_edges(fingerprints, nodes, hubs):
    return brute_force_components(
        len(fingerprints),
        list(zip(fingerprints.searchsorted(nodes), fingerprints.searchsorted(hubs))),
    )


@pytest.mark.parametrize("seed", range(10))
def test_spanning_edges_preserve_connectivity_between_two_partitions(seed):
    fingerprints = np.array(
        make_clustered_fingerprints(random.Random(seed), 20 + 100 * seed), np.uint64
    )
    buckets, partition_ids = np.random.default_rng(seed).integers(
        0, 2, (2, len(fingerprints))
    )
    left, right = (
        (buckets[partition_ids == i], fingerprints[partition_ids == i]) for i in (0, 1)
    )
    spanning_edges = find_spanning_edges(
        [
            ForestSearch(*left, build_forest(*right)),
            ForestSearch(*right, build_forest(*left)),
        ],
        4,
    )
    all_edges = [
        (a, b)
        for a, b in find_pairs_within_radius(fingerprints)
        if buckets[a] == buckets[b] and partition_ids[a] != partition_ids[b]
    ]
    assert components_from_edges(
        fingerprints, *spanning_edges
    ) == brute_force_components(len(fingerprints), all_edges)


def test_dense_cluster_requires_few_lookups():
    rng, lookup_counts = random.Random(4), []

    class CountingForest(BkForest):
        def search(self, keys, fingerprints, radius):
            lookup_counts.append(len(keys))
            return super().search(keys, fingerprints, radius)

    # A dense cluster varying in the low 16 bits, a chain of single edges extending from it, and one outlier.
    chain = [(2 ** (4 * step) - 1) << 16 for step in range(8)]
    all_fingerprints = np.array(
        sorted({*rng.sample(range(2**16), 20_000), *chain, 2**64 - 1}), np.uint64
    )
    buckets = np.zeros(len(all_fingerprints), np.int64)
    spanning_edges = find_spanning_edges(
        [
            ForestSearch(
                buckets,
                all_fingerprints,
                CountingForest(*build_forest(buckets, all_fingerprints)),
            )
        ],
        4,
    )
    assert components_from_edges(all_fingerprints, *spanning_edges) == [0] * (
        len(all_fingerprints) - 1
    ) + [len(all_fingerprints) - 1]
    assert sum(lookup_counts) < len(all_fingerprints) / 20


def test_oversized_shards_preserve_connectivity(many_tasks):
    fingerprints = make_clustered_fingerprints(random.Random(5), 900)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_tuples(
        build_fingerprint_edges(
            make_df("fingerprint long", zip(signed)), 4, shard_size=16
        )
    )
    indexed_edges = [(signed.index(node), signed.index(hub)) for node, hub in edges]
    assert brute_force_components(
        len(fingerprints), indexed_edges
    ) == brute_force_components(
        len(fingerprints), find_pairs_within_radius(fingerprints)
    )


def test_grouping_is_transitive_and_handles_edge_case_texts(many_tasks):
    rng = random.Random(2)
    words = generate_text(rng, 300).split()
    texts = [*EDGE_CASE_TEXTS, "One\x0btwo\x1cÉ", "one two\x1cÉ", "one two\x1cé"]
    for _ in range(60):
        words[rng.randrange(300)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    rows = sorted(
        collect_tuples(
            find_near_duplicate_groups(with_conflicting_columns(make_documents(texts)))
        )
    )
    assert [value % 2**64 for _, value, _ in rows] == fingerprints
    assert [component for _, _, component in rows] == brute_force_components(
        len(texts), find_pairs_within_radius(fingerprints)
    )


def test_deduplication_keeps_one_row_per_group():
    rows = [(5, "a b c"), (2, "A  b c"), (2, "A  b c"), (None, "a b c")]
    rows += [(2, "other"), (None, "lone"), (7, None), (8, "")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_with_ids(rows))
    )
    assert to_multiset(deduped_df) == {
        (*row, *CONFLICTING_COLUMNS): 1
        for row in [(2, "A  b c"), (2, "other"), (None, "lone"), (7, None)]
    }
    assert find_near_duplicate_groups(make_documents([])).isEmpty()


def test_job_matches_brute_force_on_samples(spark):
    fingerprints = [
        fingerprint(row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    components = brute_force_components(
        len(fingerprints), find_pairs_within_radius(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        sorted(collect_tuples(jobs.near_duplicates(spark, sample_dir("sf0.001"))))
        == expected
    )
