import random
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from patronage.llm.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from patronage.llm.token_ids import TokenEncoder
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_random_text


def count_sequences(plan):
    return sum(repeats for _, repeats in plan)


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_places_every_chunk_once_within_capacity(counts):
    placed_counts = [0] * (len(counts) + 1)
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(
            length * num_chunks for length, num_chunks in pattern
        ) <= len(counts)
        for length, num_chunks in pattern:
            placed_counts[length] += num_chunks * repeats
    assert placed_counts[1:] == counts


def test_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([44, 28, 28] * 6000, minlength=101)
    assert count_sequences(plan_sequences(histogram)) == 6000
    assert count_sequences(best_fit_decreasing(histogram.tolist())) == 7000


def test_repeat_counts_are_least_squares_optimal():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 40))
    patterns, repeats = fit_repeat_counts(enumerate_full_patterns(histogram), histogram)
    residuals = np.append(
        0, (histogram - np.bincount(patterns.ravel(), repeats.repeat(3), 41))[1:]
    )
    assert residuals[enumerate_full_patterns(histogram)].sum(axis=1).max() < 0.05
    assert abs(residuals[patterns].sum(axis=1)).max() < 0.05


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(tokenizers_dir, name):
    tokenizer_json = Path(tokenizers_dir, name).read_text()
    rng = random.Random(2)
    alphabet = [*"ab  '\n\t1.é日  \x85\x1c\U0001f600", "'s", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " " * 1_100_000,
        *("".join(rng.choices(alphabet, k=12)) for _ in range(1500)),
    ]
    encode = TokenEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in texts:
        assert (
            encode(text).tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_every_token_is_packed_once_without_gaps(documents, tokenizers_dir):
    rng = random.Random(1)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = [
        *((i, generate_random_text(rng, rng.randrange(90))) for i in range(300)),
        (400, " a" * 63),
        *EDGE_CASE_ROWS,
    ]
    reference_tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )

    packed = pack_chunks(tokenize_and_chunk(documents(*rows), path, 64, end_id=2), 64)
    packed_rows = packed.orderBy("sequence_id", "offset").collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequences = assemble_sequences(packed).orderBy("sequence_id").collect()
    for i, chunks in groupby(packed_rows, lambda row: row.sequence_id):
        chunks = list(chunks)
        assert [row.offset for row in chunks] == [
            0,
            *accumulate(row.length for row in chunks[:-1]),
        ]
        assert (
            sequences[i].ids == b"".join(row.ids for row in chunks)
            and sum(sequences[i].lengths) <= 64
        )
    assert len(sequences) <= sum(row.length for row in packed_rows) / 64 + 6


def test_packing_is_deterministic_and_preserves_extra_columns(cluttered):
    chunks = cluttered(
        "name long, length long, offset string",
        *((n, n % 9 + 1, "old") for n in range(200)),
    )
    packed = pack_chunks(chunks, 12)
    assert packed.columns == [*chunks.drop("offset").columns, "sequence_id", "offset"]
    assert_same_rows(packed, pack_chunks(chunks.repartition(7), 12))


def test_rejects_invalid_chunk_lengths(frame):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(frame("length long", [0], [13], [None], [12]), 12)


def test_empty_input(documents, tokenizers_dir):
    assert pack_chunks(
        tokenize_and_chunk(documents(), f"{tokenizers_dir}/byte_bpe_50k.json", 64, 2),
        64,
    ).isEmpty()
