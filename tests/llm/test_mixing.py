import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from patronage.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    compute_source_targets,
    sampled_texts,
    word_count,
)
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.texts import EDGE_CASE_ROWS

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"


def compute_reference_targets(sizes, weights, total, max_epochs):
    """Compute source targets by iteratively capping them and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        allocations = {
            source: Fraction(total - sum(capped.values())) * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["", "B", "a", "￿", "\U0001f600", None]
    base_rows = [
        (doc_id, rng.choice(sources), rng.randrange(200)) for doc_id in range(600)
    ]
    return [
        *base_rows,
        *base_rows[:5],
        (None, "a", 9),
        (700, "wordless", 0),
        (701, "hot", None),
        (702, "z", 10**5),
    ]


def test_sampled_size_matches_target_per_source(cluttered, rows):
    doc_sizes = cluttered(DOCUMENT_SIZE_SCHEMA, *rows)
    result = mix_sources(
        doc_sizes,
        compute_source_targets(
            doc_sizes,
            assign_round_robin_weights(doc_sizes, [5, 2, 1]),
            share=1.5,
            max_epochs=2,
        ),
    )
    assert "Python" not in physical_plan(result)
    result = result.collect()
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )

    assert_same_rows(
        [row[:3] for row in result],
        [(doc_id, source, size or 0) for doc_id, source, size in rows],
    )
    for source, target in compute_reference_targets(
        source_sizes, weights, Fraction(3, 2) * source_sizes.total(), 2
    ).items():
        source_rows = [row for row in result if row.source == source]
        epochs = round(source_rows[0].target) // max(source_sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def run_sampling(num_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        doc_sizes = session.createDataFrame(rows, DOCUMENT_SIZE_SCHEMA).repartition(
            num_partitions
        )
        targets = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), (F.sum("size") / 2).alias("target")
        )
        return Counter(
            mix_sources(doc_sizes, targets, seed).select("doc_id", "taken").collect()
        )

    assert (
        run_sampling(2, seed=0) == run_sampling(13, seed=0) != run_sampling(2, seed=1)
    )


def test_targets_are_zero_without_weight_and_capped_at_max_epochs(frame):
    doc_sizes = frame(
        DOCUMENT_SIZE_SCHEMA, (1, "a", 10), (2, "b", 10), (3, "c", 10), (4, None, 10)
    )
    weights = frame(
        "source string, weight double",
        ("a", 1.0),
        ("b", None),
        (None, 3.0),
        ("absent", 9.0),
    )
    targets = compute_source_targets(
        doc_sizes, weights, share=100, max_epochs=3
    ).select("source", "target")
    assert_same_rows(targets, [("a", 30.0), ("b", 0.0), ("c", 0.0), (None, 30.0)])


def test_word_count_splits_on_ascii_whitespace_only(documents):
    word_counts = documents(*EDGE_CASE_ROWS).select("doc_id", word_count("text"))
    assert_same_rows(
        word_counts,
        [
            (doc_id, len((text or "").encode().split()))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_sampled_texts_are_repeated_and_truncated_at_word_boundary(frame):
    cases = {
        (" a\nb  c ", 3, 5): [" a\nb  c ", " a\nb"],
        ("a", 1, 2): ["a", "a"],
        ("a", 1, 0): [],
        (None, 0, 0): [],
    }
    cases["w " * 200_000, 200_000, 150_000] = [("w " * 150_000).strip()]
    df = frame("text string, size long, taken long", *cases)
    result = df.withColumn("texts", sampled_texts(*map(F.col, df.columns))).collect()
    assert {row[:3]: row.texts for row in result} == cases


def test_empty_input(frame):
    doc_sizes = frame(DOCUMENT_SIZE_SCHEMA)
    assert mix_sources(
        doc_sizes,
        compute_source_targets(doc_sizes, assign_round_robin_weights(doc_sizes, [1])),
    ).isEmpty()
