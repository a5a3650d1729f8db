"""Near-duplicate detection using SimHash fingerprints and Hamming distance search with vantage-point trees.

Fingerprints are deduplicated first. The top levels of the tree then partition them into shards that overlap at
their boundaries, and one task per shard builds the rest of the tree. Every pair within the distance limit is found.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.llm.corpus import empty_if_null, row_key
from patronage.llm.salting import salted_left_join
from patronage.llm.vantage_tree import ShardTree, find_pairs_within_distance
from patronage.operators.components import connected_components
from patronage.scratch import materialize_as_parquet
from patronage.session import get_shuffle_partitions

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
MAX_SHARD_SIZE = 2_000_000
# Sample size for choosing shard boundaries: fingerprints per shard, capped by both total count and fraction.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1_000_000
MAX_SAMPLE_SHARE = 0.125


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and repeated shingles count each time. Text with too few
    words forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while block := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
            bit_counts += (
                np.unpackbits(np.frombuffer(block, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(text.as_py()) for text in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(empty_if_null(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint`, `component_id` (the group's smallest id), `kept` and `row_key` for each row.
    Exactly one row per group is marked `kept`, even among identical rows: the one with the smallest id, nulls last.
    Texts with no words are matched like any other. Empty input returns no rows.
    """
    rows = docs.select(
        "doc_id",
        fingerprint("text", shingle_words).alias("fingerprint"),
        row_key().alias("row_key"),
    )
    rows = materialize_as_parquet(
        rows.withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "row_key", "row")
    distinct_fingerprints = materialize_as_parquet(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_members = materialize_as_parquet(
        distinct_fingerprints.join(components, "fingerprint")
    )
    canonical_by_component = component_members.groupBy("component").agg(
        F.min("first").alias("first")
    )
    candidates = (
        salted_left_join(
            component_members.drop("first"), canonical_by_component, "component"
        )
        .drop("component")
        .unionByName(distinct_fingerprints)
    )
    canonical_by_fingerprint = candidates.groupBy("fingerprint").agg(
        F.min("first").alias("leader")
    )
    return salted_left_join(rows, canonical_by_fingerprint, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("leader.row_key.doc_id").alias("component_id"),
        (F.col("row") == F.col("leader.row")).alias("kept"),
        "row_key",
    )


def find_fingerprint_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all pairs (`a`, `b`) of distinct `fingerprint` values within Hamming distance `max_distance`."""

    def find_shard_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for smaller, larger in find_pairs_within_distance(
            _concat_fingerprints(batches), max_distance
        ):
            yield _build_edge_batch(smaller, larger)

    return (
        _group_by_shard(distinct_fingerprints, max_distance)
        .applyInArrow(find_shard_pairs, "a long, b long")
        .distinct()
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges with the same connectivity as `find_fingerprint_pairs`, at most one per fingerprint per shard."""

    def find_shard_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprints = np.sort(_concat_fingerprints(batches).view(np.int64))
        parents = np.arange(len(fingerprints))

        def find_roots(nodes: np.ndarray) -> np.ndarray:
            while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
                parents[nodes] = grandparents
            return grandparents

        for pair in find_pairs_within_distance(
            fingerprints.view(np.uint64), max_distance
        ):
            edge_roots = find_roots(
                np.searchsorted(fingerprints, np.array(pair).view(np.int64))
            )
            while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
                np.minimum.at(parents, edge_roots.max(axis=0), edge_roots.min(axis=0))
                edge_roots = find_roots(edge_roots)
        component_min = fingerprints[find_roots(np.arange(len(fingerprints)))]
        yield _build_edge_batch(
            component_min[component_min != fingerprints],
            fingerprints[component_min != fingerprints],
        )

    return _group_by_shard(distinct_fingerprints, max_distance).applyInArrow(
        find_shard_edges, "a long, b long"
    )


def _group_by_shard(distinct_fingerprints: DataFrame, max_distance: int) -> GroupedData:
    fingerprints = distinct_fingerprints.select("fingerprint")
    num_fingerprints = max(fingerprints.count(), 1)
    min_shards = 2 * get_shuffle_partitions(distinct_fingerprints.sparkSession)
    sample_size = min(
        SAMPLE_PER_SHARD * max(min_shards, num_fingerprints / MAX_SHARD_SIZE),
        MAX_SAMPLE,
    )
    sample_fraction = min(sample_size / num_fingerprints, MAX_SAMPLE_SHARE)
    sample = (
        fingerprints.sample(sample_fraction, seed=0)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    tree = ShardTree(sample, max_distance, min_shards, sample_fraction * MAX_SHARD_SIZE)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shard_ids, shard_members = zip(*tree.route(_concat_fingerprints([batch])))
            shard_column = np.repeat(
                shard_ids, [len(members) for members in shard_members]
            )
            yield pa.record_batch(
                {
                    "shard": shard_column,
                    "fingerprint": np.concatenate(shard_members).view(np.int64),
                }
            )

    return fingerprints.mapInArrow(
        assign_shards, "shard long, fingerprint long"
    ).groupBy("shard")


def _concat_fingerprints(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([batch["fingerprint"].to_numpy() for batch in batches]).view(
        np.uint64
    )


def _build_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
