"""Synthetic texts for the corpus tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no break spaces\x85here\x1c",
    "ÉCOLE İstanbul ß \x00 \U0001f600 日本語の文章 �\U0010fffd",
    "<s>special<|endoftext|>strings</s> <0x41> ▁mark",
    "12345 !!! ---",
    "x" * 30_000,
    "a very long text, " * 20_000,
]
# The edge-case texts, followed by a duplicate row, a duplicate ID and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (9003, "one"),
    (9003, "another text"),
    (None, "no id"),
    (None, None),
]


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ren tu sa vel no pa dor"
) -> list[str]:
    """Generate `count` random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_random_text(rng: random.Random, count: int, **word_options: str) -> str:
    """Generate a string of `count` space-separated random words."""
    return " ".join(words(rng, count, **word_options))
