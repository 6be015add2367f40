"""Tests for cover tree invariants and dual-tree top-k search, using a brute-force reference."""

import math
from importlib.resources import files

import duckdb
import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import collect_tuples, assert_same_table, sample_dir
from tests.llm.corpus import with_conflicting_columns
from tillroll.llm import jobs
from tillroll.llm.cover_tree import DualTreeSearch, build_cover_tree
from tillroll.llm.top_k import quantize, top_k_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    rows = []
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in data
            if vec_id != query_id
        }
        scores = {
            vec_id: max(1 - 2**63, min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def make_clustered_vectors(rng, count):
    return rng.integers(-500, 500, (12, 6))[rng.integers(0, 12, count)] + rng.integers(
        -9, 9, (count, 6)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(
        np.arange(600), make_clustered_vectors(np.random.default_rng(1), 600)
    )
    for node in np.flatnonzero(tree.child_count):
        children = tree.children(np.array([node]))
        members = tree.members(children)
        centres = tree.points[tree.start[children]]
        assert members.tolist() == tree.members(np.array([node])).tolist()
        assert np.linalg.norm(
            tree.points[members] - centres[0], axis=1
        ).max() == pytest.approx(tree.radius[node])
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            ~np.eye(len(centres), dtype=bool)
        ]
        assert tree.radius[children].max() < min(
            centre_distances.min(), tree.radius[node]
        )


def test_search_is_exact_and_prunes_most_pairs_on_clustered_data():
    points = make_clustered_vectors(np.random.default_rng(2), 4_000)
    search = DualTreeSearch(build_cover_tree(np.arange(500), points[:500]), 5)
    for batch_ids in np.split(np.arange(4_000), 2):
        search.search(build_cover_tree(batch_ids, points[batch_ids]))
    scores = points[:500] @ points.T - 2**40 * np.eye(500, 4_000, dtype=np.int64)
    top_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert sorted(search.matches().tolist()) == sorted(
        [q, vec_id, scores[q, vec_id]] for q in range(500) for vec_id in top_ids[q]
    )
    assert search.scored_pairs < 0.25 * scores.size


def test_handles_ties_duplicates_and_zero_vectors_across_blocks(many_tasks):
    rng = np.random.default_rng(3)
    points = [
        *rng.integers(-2, 3, (400, 4)).tolist(),
        *[[2, 1, 0, -1]] * 200,
        *[[0, 0, 0, 0]] * 20,
    ]
    rows = list(zip(rng.permutation(620).tolist(), points))
    result_df = top_k_inner_products(
        make_df(VECTORS_SCHEMA, rows[::7]),
        make_df(VECTORS_SCHEMA, rows),
        6,
        tree_cells=1_024,
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force_top_k(rows[::7], rows, 6)
    )


def test_handles_edge_case_rows_overflow_and_empty_input():
    valid_rows = [
        (-1, [3, 4]),
        (2, [5]),
        (3, []),
        (4, [2**31 + 1, 1, 9]),
        (5, [2**30 + 1, -1]),
        (6, [-(2**63), 2**62]),
    ]
    vectors_df = make_df(
        VECTORS_SCHEMA,
        [*valid_rows, (2, [5]), (2, [1, 7]), (None, [9, 9]), (7, None), (8, [1, None])],
    )
    result_df = top_k_inner_products(
        with_conflicting_columns(vectors_df), with_conflicting_columns(vectors_df), 20
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )
    assert top_k_inner_products(vectors_df, make_df(VECTORS_SCHEMA, []), 1).isEmpty()
    assert top_k_inner_products(make_df(VECTORS_SCHEMA, []), vectors_df, 1).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors():
    vectors = [[0.99, -0.001, 3e38], [1.0, math.nan], [-math.inf], [None], None, []]
    quantized_df = make_df("embedding array<float>", zip(vectors)).select(
        quantize("embedding", 64)
    )
    assert collect_tuples(quantized_df) == list(
        zip([[63, -1, 2**63 - 1], None, None, None, None, []])
    )


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.1')}/embeddings.parquet"
        ).create_view("embeddings")
        expected = connection.sql(
            (files("tillroll.llm") / "nearest_embeddings.sql").read_text()
        ).to_arrow_table()
    assert_same_table(jobs.nearest_embeddings(spark, sample_dir("sf0.1")), expected)
