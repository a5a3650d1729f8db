import math
import random

import numpy as np
import pytest

from patronage.llm import quality
from patronage.llm.corpus import sample_labelled_examples
from patronage.llm.quality import FtrlConfig, score_quality, train_quality_model
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_random_text, words

EXAMPLE_SCHEMA = "text string, label boolean"


def make_labelled_examples(seed, count):
    """Generate a balanced set of synthetic prose and low-quality text (menus, all caps and repeated words)."""
    rng = random.Random(seed)
    corruptions = (
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(sorted(tokens[:6] * 9)),
    )
    pairs = [
        (
            (generate_random_text(rng, 60), True),
            (rng.choice(corruptions)(words(rng, 50)), False),
        )
        for _ in range(count // 2)
    ]
    return [example for pair in pairs for example in pair]


@pytest.fixture(scope="module")
def model(cluttered):
    return train_quality_model(
        cluttered(
            EXAMPLE_SCHEMA,
            *make_labelled_examples(0, 300),
            (None, False),
            ("no label", None),
        )
    )


def compute_accuracy(model, documents):
    texts, labels = zip(*make_labelled_examples(1, 200))
    scored = score_quality(documents(*enumerate(texts)), model).collect()
    return sum((row.score >= 0.5) == labels[row.doc_id] for row in scored) / len(labels)


def test_classifies_unseen_prose_and_low_quality_text(model, documents):
    assert compute_accuracy(model, documents) >= 0.98


def test_shard_averaging_is_accurate_and_independent_of_partitioning(
    monkeypatch, frame, documents
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 100)
    first, second = (
        train_quality_model(
            frame(EXAMPLE_SCHEMA, *make_labelled_examples(0, 300)).repartition(n)
        )
        for n in (1, 5)
    )
    assert (first.weights == second.weights).all()
    assert compute_accuracy(first, documents) >= 0.98


def test_long_texts_increase_shard_count(monkeypatch, frame):
    examples = frame(
        EXAMPLE_SCHEMA,
        *((f"word{n} other{n % 2} " * 500, n % 2 == 0) for n in range(12)),
    )
    with monkeypatch.context() as patched:
        patched.setattr(quality, "EXAMPLES_PER_SHARD", 4)
        three_shard_model = train_quality_model(examples)
    monkeypatch.setattr(quality, "WORDS_PER_SHARD", 4000)
    assert (train_quality_model(examples).weights == three_shard_model.weights).all()


def test_updates_match_published_ftrl_rule():
    alpha = 0.5
    beta = 1.0
    l1 = 0.1
    l2 = 0.2
    z = 0.0
    n = 0.0
    for _ in range(quality.MIN_UPDATES + 1):
        weight = (
            0
            if abs(z) <= l1
            else -(z - math.copysign(l1, z)) / ((beta + math.sqrt(n)) / alpha + l2)
        )
        gradient = (1 / (1 + math.exp(-2 * weight)) - 1) * 2
        z = z + gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / alpha * weight
        n = n + gradient**2
    fitted_weights = FtrlConfig(alpha, beta, l1, l2).fit(
        [(np.array([0, 2]), np.array([2.0, 1e-6]), True)], size=3
    )
    assert fitted_weights.tolist() == [pytest.approx(weight), 0, 0]


def test_low_quality_suffix_lowers_score_of_long_text(model, documents):
    rng = random.Random(2)
    prefix = generate_random_text(rng, 20_000)
    scores = dict(
        score_quality(
            documents((1, prefix), (2, prefix + " | ".join(words(rng, 60_000)))), model
        ).collect()
    )
    assert scores[1] > 0.5 > scores[2]


def test_scores_every_edge_case_row(model, documents):
    scored = score_quality(documents(*EDGE_CASE_ROWS), model).collect()
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (9000, 9001, 9002)}) == 1


def test_empty_training_set_or_input(model, frame, documents):
    assert (
        score_quality(
            documents((1, "text")), train_quality_model(frame(EXAMPLE_SCHEMA))
        )
        .first()
        .score
        == 0.5
    )
    assert score_quality(documents(), model).isEmpty()


def test_examples_are_a_bounded_sample_of_the_labelled_documents(cluttered, documents):
    docs = documents(
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "unlabelled"),
        (5, "null label"),
        (None, "no id"),
    )
    labels = cluttered(
        "doc_id long, good int",
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (5, None),
        (None, 1),
        (6, 0),
    )
    assert_same_rows(
        sample_labelled_examples(docs, labels, "good"), [("a", True), ("", True)]
    )
    assert sample_labelled_examples(docs, labels, "good", max_examples=1).count() == 1
