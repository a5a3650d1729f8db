import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patronage.llm.token_counts import (
    MAX_VECTORIZED_SYMBOLS,
    TokenCounter,
    count_document_tokens,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model_file(tokenizers_dir):
    return f"{tokenizers_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aeinst  ▁=-.\r\n", max_size=60), max_size=8))
def test_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "size", [15, 16, 17, MAX_VECTORIZED_SYMBOLS - 1, MAX_VECTORIZED_SYMBOLS, 20_000]
)
def test_long_runs_and_tied_merge_ranks(counter, library, size):
    rng = random.Random(size)
    texts = [
        " " * size,
        " " * size + "the",
        "a" * size,
        "=" * size,
        "".join(rng.choices("aeinrst", k=size)),
    ]
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_edge_case_rows(documents, model_file, library):
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        count_document_tokens(documents(*EDGE_CASE_ROWS), model_file), expected
    )


def test_empty_input(documents, model_file):
    assert count_document_tokens(documents(), model_file).isEmpty()
