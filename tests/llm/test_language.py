import random
from collections import Counter

import numpy as np
import pytest

from patronage.llm.language import (
    WORD_SEPARATOR,
    LanguageProfileEncoder,
    identify_languages,
    train_language_model,
)
from tests.llm.texts import EDGE_CASE_ROWS, generate_random_text

# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "ab": "ka lo mi ren tu",
    "ba": "ak ol im ner ut",
    "cy": "да ни ро ст ель",
    "zh": "日 本 語 文 章",
}
EXAMPLE_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    training_rows = [
        (lang, generate_random_text(rng, 60, syllables=syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(20)
    ]
    return [
        *training_rows,
        training_rows[0],
        (None, "no language"),
        ("mute", None),
        ("digits", "123 456"),
    ]


@pytest.fixture(scope="module")
def model(cluttered, examples):
    return train_language_model(cluttered(EXAMPLE_SCHEMA, *examples))


def test_profile_bundles_bound_and_rotated_letter_vectors():
    encoder = LanguageProfileEncoder(dimensions=256)
    letter_vectors = encoder.letter_vectors()
    slots = [
        WORD_SEPARATOR,
        WORD_SEPARATOR,
        *(encoder.slot_of[ord(letter)] for letter in "ababab é "),
    ]
    signs = 1 - 2 * np.unpackbits(letter_vectors, axis=1).astype(int)
    expected = 0
    for (first, second, third), count in Counter(
        zip(slots, slots[1:], slots[2:])
    ).items():
        expected += (
            count.bit_length()
            * np.roll(signs[first], 16)
            * np.roll(signs[second], 8)
            * signs[third]
        )
    assert (
        encoder.bundle(["  ABabab, 7 É"], np.array([0]), letter_vectors)[0].tolist()
        == expected.tolist()
    )


def test_classifies_short_unseen_texts(model, documents):
    rng = random.Random(1)
    labels = list(LANGUAGES) * 50
    docs = documents(
        *enumerate(
            generate_random_text(rng, 6, syllables=LANGUAGES[lang]) for lang in labels
        )
    )
    assert (
        sum(
            row.lang_pred == labels[row.doc_id]
            for row in identify_languages(docs, model).collect()
        )
        >= 198
    )


def test_prediction_uses_full_text(model, documents):
    rng = random.Random(2)
    text = "ka " * 20_000 + generate_random_text(rng, 30_000, syllables=LANGUAGES["cy"])
    assert identify_languages(documents((1, text)), model).first().lang_pred == "cy"


def test_model_is_independent_of_partitioning(model, frame, examples):
    single_partition_model = train_language_model(
        frame(EXAMPLE_SCHEMA, *reversed(examples)).coalesce(1)
    )
    assert model.languages == single_partition_model.languages == sorted(LANGUAGES)
    assert (model.prototypes == single_partition_model.prototypes).all()


def test_only_texts_without_letters_are_undetermined(model, documents):
    predictions = identify_languages(documents(*EDGE_CASE_ROWS), model).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_breaks_ties_alphabetically(frame, documents):
    tied_model = train_language_model(
        frame(EXAMPLE_SCHEMA, ("b", "same text"), ("a", "same text"))
    )
    assert identify_languages(documents((1, "same text")), tied_model).first() == (
        1,
        "a",
        pytest.approx(1),
    )


def test_empty_training_set_or_input(model, frame, documents):
    assert identify_languages(
        documents((1, "text")), train_language_model(frame(EXAMPLE_SCHEMA))
    ).first() == (1, "und", 0)
    assert identify_languages(documents(), model).isEmpty()
