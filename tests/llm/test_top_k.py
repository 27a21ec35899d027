"""Tests that top-k inner product search exactly matches brute-force search."""

import numpy as np
import pytest

from colsieve.bounded import create_local_df
from colsieve.llm.ball_tree import HIGHEST, LOWEST, ShardSearch
from colsieve.llm.top_k import quantize, top_k_inner_products
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import as_on_a_cluster, with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    results = []
    for query_id, query in sorted(queries):
        scored = [
            (
                -max(min(sum(a * b for a, b in zip(query, vector)), HIGHEST), -HIGHEST),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def search(spark, queries, candidates, k, **options):
    tables = [create_local_df(spark, rows, SCHEMA) for rows in (queries, candidates)]
    return collect_sorted_tuples(
        top_k_inner_products(*map(with_clashing_columns, tables), k, **options)
    )


@pytest.mark.parametrize("spread", [2, 1000])
def test_sharded_search_matches_brute_force(spark, spread):
    vectors = np.random.default_rng(17).integers(-spread, spread, (900, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-50))
    with as_on_a_cluster(spark):
        actual = search(
            spark, rows[::20], rows, 7, shard_rows=40, block_rows=20, leaf_size=4
        )
    assert actual == reference_top_k(rows[::20], rows, 7)


def test_bounds_prune_candidates_and_shared_thresholds_improve_pruning():
    vectors = np.random.default_rng(18).normal(0, 1000, (8000, 3)).astype(np.int64)
    ids, queries = np.arange(8000), vectors[:50]

    def search_shard(shard, thresholds):
        state = ShardSearch(-ids[:50] - 1, queries, thresholds, 5)
        state.run(ids[shard], vectors[shard], leaf_size=16)
        return state

    first_search = search_shard(slice(7000), np.full(50, LOWEST))
    assert (first_search.scores == -np.sort(-queries @ vectors[:7000].T)[:, :5]).all()
    assert first_search.scored < 0.1 * 50 * 7000
    cold_start, warm_start = (
        search_shard(slice(7000, None), thresholds)
        for thresholds in (np.full(50, LOWEST), first_search.bars)
    )
    assert warm_start.scored < 0.7 * cold_start.scored


def test_edge_case_rows(spark):
    valid_rows = [(1, [3, 4]), (2, [0, 0]), (3, []), (4, [5])]
    valid_rows += [(5, [2**62, -(2**62), 1]), (6, [2**40 + 1, 7])]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    rows = valid_rows + invalid_rows + valid_rows[:1]
    assert search(spark, rows, rows, 10, leaf_size=1) == reference_top_k(
        valid_rows, valid_rows + valid_rows[:1], 10
    )


def test_empty_inputs_and_self_match_return_no_results(spark):
    single_row = [(1, [1])]
    for queries, candidates in (
        ([], single_row),
        (single_row, []),
        (single_row, single_row),
    ):
        assert search(spark, queries, candidates, 3) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001, 1.0, 1e38],
        [],
        None,
        [1.0, None],
        [np.nan],
        [np.inf],
        [-np.inf],
    ]
    df = create_local_df(spark, enumerate(vectors), "id int, embedding array<float>")
    actual = [
        row[1]
        for row in collect_sorted_tuples(df.select("id", quantize("embedding", 1024)))
    ]
    assert actual == [[512, -1, 1024, HIGHEST], [], *[None] * 5]
