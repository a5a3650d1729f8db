import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from patronage.llm.simhash import find_fingerprint_pairs, find_near_duplicates
from patronage.llm.vantage_tree import ShardTree, find_pairs_within_distance
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, words


def reference_fingerprint(text, shingle_size=3):
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[start : start + shingle_size]
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def brute_force_close_pairs(fingerprints, max_distance):
    rows, columns = np.nonzero(
        (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance)
        & (fingerprints[:, None] < fingerprints)
    )
    return set(zip(fingerprints[rows].tolist(), fingerprints[columns].tolist()))


@pytest.fixture(scope="module")
def prints():
    """Return random fingerprints, a near neighbour of each, and one dense cluster."""
    rng = np.random.default_rng(0)
    random_fingerprints = rng.integers(0, 2**64, 1500, np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (2, 1500), np.uint64)
    )
    cluster = random_fingerprints[0] ^ rng.integers(0, 2**12, 900, np.uint64)
    return np.unique(
        np.concatenate([random_fingerprints, random_fingerprints ^ flip_masks, cluster])
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_sharded_tree_search_matches_brute_force(prints, distance):
    shards = dict(
        ShardTree(
            prints[::9], distance, min_shards=12, max_sampled_per_shard=10**6
        ).route(prints)
    )
    blocks = (
        block
        for shard in shards.values()
        for block in find_pairs_within_distance(shard, distance)
    )
    assert {
        pair for a, b in blocks for pair in zip(a.tolist(), b.tolist())
    } == brute_force_close_pairs(prints, distance)
    assert len(shards) == 12


def test_small_sample_produces_balanced_shards(prints):
    shards = ShardTree(
        prints[::9], 2, min_shards=12, max_sampled_per_shard=10**6
    ).route(prints)
    assert max(len(shard) for _, shard in shards) < len(prints) / 3


def test_shards_are_split_until_within_size_limit(prints):
    shards = ShardTree(prints, 2, min_shards=1, max_sampled_per_shard=500).route(prints)
    assert max(len(shard) for _, shard in shards) <= 500


def test_find_fingerprint_pairs_returns_each_close_pair_once(frame, prints):
    pairs = find_fingerprint_pairs(
        frame("fingerprint long", *zip(prints.view(np.int64).tolist()))
    ).collect()
    assert sorted((a % 2**64, b % 2**64) for a, b in pairs) == sorted(
        brute_force_close_pairs(prints, 2)
    )


def test_near_duplicate_groups_match_brute_force(documents):
    rng, texts = random.Random(5), []
    for _ in range(6):
        tokens = words(rng, 400)
        for _ in range(25):
            tokens[rng.randrange(400)] = words(rng, 1)[0]
            texts.append(" ".join(tokens))
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = [{row_index} for row_index in range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 4
        for a in range(len(rows))
        for b in components[a]
    )

    result = find_near_duplicates(documents(*rows)).collect()
    expected = zip([doc_id for doc_id, _ in rows], fingerprints, component_ids)
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result],
        expected,
    )
    expected_kept_ids = [
        (component_ids[first_index],) for first_index in set(map(min, components))
    ]
    assert_same_rows([(row.doc_id,) for row in result if row.kept], expected_kept_ids)


def test_empty_input(documents):
    assert find_near_duplicates(documents()).isEmpty()
