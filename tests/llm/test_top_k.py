import math

import numpy as np
import pytest

from patronage.llm.cover_tree import MAX_SCORE, MIN_SCORE, CoverTree, DualTreeSearch
from patronage.llm.top_k import build_block_pairs, quantize, top_k
from tests.comparing import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def clipped_dot_product(left, right):
    return min(max(sum(map(math.prod, zip(left, right))), MIN_SCORE), MAX_SCORE)


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scored = sorted(
            (-clipped_dot_product(query, vector), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def generate_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.integers(-300, 300, (30, dimensions))
    return centres[rng.integers(0, 30, count)] + rng.integers(
        -4, 5, (count, dimensions)
    )


@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_dual_tree_search_prunes_most_pairs_and_finds_exact_neighbours(dimensions):
    vectors = generate_clustered_vectors(20_000, dimensions)
    ids = np.arange(20_000)
    search = DualTreeSearch(
        CoverTree(ids[::5], vectors[::5]), CoverTree(ids, vectors), k=3
    )
    for row in range(0, 4000, 20):
        scores = (vectors @ vectors[search.queries.ids[row]]).astype(float)
        scores[search.queries.ids[row]] = -np.inf
        assert (
            search.neighbours[row].tolist()
            == np.argsort(-scores, kind="stable")[:3].tolist()
        )
    assert search.scored < 0.3 * 4000 * 20_000


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(np.arange(3000), generate_clustered_vectors(3000, 4))
    for node, centre in enumerate(tree.centre):
        points = tree.points[tree.start[node] :][: tree.size[node]]
        assert np.linalg.norm(points - centre, axis=1).max() <= tree.radius[node]
        children = tree.centre[tree.first_child[node] :][: tree.children[node]]
        pairwise_distances = np.linalg.norm(children[:, None] - children, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert (pairwise_distances > tree.radius[node] / 2).all() and (
            children[:1] == centre
        ).all()


def test_prunes_most_block_pairs_before_shuffle_and_distributes_duplicates(frame):
    vectors = generate_clustered_vectors(9000, 16)
    vectors[::3] = vectors[0]
    data = frame(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    _, block_assignments = build_block_pairs(
        data, data, 3, max_block_components=16 * 500
    )
    sizes = [
        row["count"]
        for row in block_assignments.groupBy("query_block", "data_block")
        .count()
        .collect()
    ]
    assert sum(sizes) < 0.3 * 18 * 9000 and max(sizes) < 600

    result = top_k(
        data.filter("vec_id % 5 = 0"), data, 3, max_block_components=16 * 500
    )
    scores = vectors[::5] @ vectors.T
    scores[np.arange(1800), np.arange(0, 9000, 5)] = MIN_SCORE
    neighbours = [row.vec_id for row in result.orderBy("query_id", "rank").collect()]
    assert (
        neighbours == np.argsort(-scores, axis=1, kind="stable")[:, :3].ravel().tolist()
    )


def test_ties_and_duplicates_across_many_blocks(cluttered):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 4)).tolist()
    data = list(enumerate([*vectors, *[[2, 2, 2, 2]] * 450, [0, 0, 0, 0]], -20))
    queries = data[::3]
    result = top_k(
        cluttered(VECTOR_SCHEMA, *queries),
        cluttered(VECTOR_SCHEMA, *data),
        5,
        max_block_components=1700,
    )
    assert_same_rows(result, brute_force_top_k(queries, data, 5))


def test_edge_case_vectors_and_fewer_than_k_candidates(cluttered):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**31 + 1, 1, -5]),
        (5, [2**31 + 3, 2]),
    ]
    duplicate_or_null_rows = [
        (1, [1, 2]),
        (2, [-9, 9]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
    ]
    df = cluttered(VECTOR_SCHEMA, *valid_rows, *duplicate_or_null_rows)
    assert_same_rows(top_k(df, df, 9), brute_force_top_k(valid_rows, valid_rows, 9))


def test_large_magnitude_vectors_are_included_with_exact_scores(frame):
    small_vectors = np.random.default_rng(2).integers(-300, 300, (700, 2)).tolist()
    large_vectors = [
        [2**40, 1],
        [2**53 + 1, 0],
        [2**62 + 1, -(2**62)],
        [2**62, 2**62],
        [-(2**63), 5],
        [2**63 - 1, 2**63 - 1],
    ]
    data = list(enumerate([*small_vectors, *large_vectors]))
    for queries, candidates in ((data[-60:], data), (data[-6:], data[-6:])):
        result = top_k(
            frame(VECTOR_SCHEMA, *queries), frame(VECTOR_SCHEMA, *candidates), 5
        )
        assert sorted(map(tuple, result.collect())) == sorted(
            brute_force_top_k(queries, candidates, 5)
        )


def test_quantize_floors_and_handles_null_non_finite_and_overflow_values(frame):
    vectors = frame(
        "v array<float>", [[0.999, -0.001, None, math.nan, -math.inf, 3e38]]
    )
    assert vectors.select(quantize("v", 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_empty_vectors_score_zero(frame):
    data = [(vec_id, []) for vec_id in range(40)]
    assert_same_rows(
        top_k(frame(VECTOR_SCHEMA, *data), frame(VECTOR_SCHEMA, *data), 2),
        brute_force_top_k(data, data, 2),
    )


def test_empty_queries_or_candidates(frame):
    single_row_df = frame(VECTOR_SCHEMA, (1, [1]))
    empty_df = frame(VECTOR_SCHEMA)
    assert (
        top_k(single_row_df, empty_df, 5).isEmpty()
        and top_k(empty_df, single_row_df, 5).isEmpty()
        and top_k(single_row_df, single_row_df, 5).isEmpty()
    )
