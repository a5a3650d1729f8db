"""Vectorized token counting for SentencePiece BPE models.

The distinct words in a batch are concatenated into one symbol array. Each iteration merges the lowest-ranked pair
of every word in a few array operations, then drops the words that have no merges left.
"""

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.llm.arrays import code_points, batch_texts
from patronage.llm.corpus import empty_if_null

SPACE_MARKER = "▁"
TEXT_BYTES_PER_BATCH = 4 << 20
WORDS_PER_BATCH = 1 << 14
# Vectorized merging is quadratic in run length (one pass per merge). Longer runs use a heap, with the same result.
MAX_VECTORIZED_SYMBOLS = 512
NO_MERGE = np.iinfo(np.int32).max


def count_document_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document.

    Token counts match SentencePiece's encoding of the full text without special tokens. Null text has 0 bytes and
    0 tokens. Duplicate rows and rows with a null id are kept, and empty input produces empty output.
    """
    n_bytes = F.octet_length(empty_if_null("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count("text", model_file).alias("n_tokens"),
    )


def token_count(text: Column | str, model_file: str) -> Column:
    """Return a column with the number of tokens in `text`.

    The model must be BPE with byte fallback. It is loaded once on the driver and shipped to the tasks.
    """
    counter = TokenCounter(Path(model_file).read_bytes())

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            counter.count(batch) for batch in batch_texts(texts, TEXT_BYTES_PER_BATCH)
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count_tokens(text)


class TokenCounter:
    """BPE token counter that stores the model's merge table as arrays.

    A symbol is a piece id. All unknown characters share one additional id.
    """

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        self.unknown = processor.get_piece_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            symbol
            for symbol in range(self.unknown)
            if not any(check(symbol) for check in special_checks)
        ]
        vocab = {
            processor.id_to_piece(symbol).replace(SPACE_MARKER, " "): symbol
            for symbol in normal_ids
        }
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("The model has pieces that span words.")

        char_to_symbol = {
            ord(piece): symbol for piece, symbol in vocab.items() if len(piece) == 1
        }
        self.symbol_of = np.full(max(char_to_symbol) + 2, self.unknown, np.int32)
        self.symbol_of[list(char_to_symbol)] = list(char_to_symbol.values())
        char_symbols = self._symbols(
            code_points(chr(len(self.symbol_of) - 1).join(vocab))
        )
        within_piece = (char_symbols[:-1] != self.unknown) & (
            char_symbols[1:] != self.unknown
        )
        self.neighbours = pd.Index(
            np.unique(self._pair(char_symbols[:-1], char_symbols[1:])[within_piece])
        )

        self.merges = {
            self._pair(vocab[piece[:split_idx]], vocab[piece[split_idx:]]): symbol
            for piece, symbol in vocab.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in vocab and piece[split_idx:] in vocab
        }
        self.pairs, self.products = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), self.unknown]
        )
        scores = np.array(
            [processor.get_score(symbol) for symbol in range(self.unknown)]
        )
        self.rank_of = np.append(np.unique(-scores, return_inverse=True)[1], NO_MERGE)

        pieces = list(vocab)
        test_texts = [
            "".join(pieces[start::997]) + "\U0010fffd" for start in range(200)
        ]
        if self.count(test_texts).tolist() != [
            len(processor.encode(text)) for text in test_texts
        ]:
            raise ValueError("The model is not plain BPE with byte fallback.")

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [
            self.library.normalize(text).replace(SPACE_MARKER, " ").encode()
            for text in texts
        ]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        data = b"".join(normalized)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        tokens_per_word = np.zeros(len(words.dictionary), np.int64)
        for start in range(0, len(tokens_per_word), WORDS_PER_BATCH):
            batch_slice = slice(start, start + WORDS_PER_BATCH)
            tokens_per_word[batch_slice] = self._count_words(
                words.dictionary[batch_slice].to_pylist()
            )
        cumulative_counts = np.append(
            0, np.cumsum(tokens_per_word[words.indices.to_numpy()])
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])

    def _count_words(self, words: list[str]) -> np.ndarray:
        """Return the number of tokens in each word.

        Words are first split into independent runs between characters that are never adjacent in any piece.
        """
        characters = code_points("".join(words))
        symbols = self._symbols(characters)
        word_starts = np.cumsum([0, *map(len, words[:-1])])
        is_run_start = np.append(
            True, self.neighbours.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_run_start[word_starts] = True
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.diff(run_starts, append=len(symbols))

        counts = np.zeros(len(symbols), np.int64)
        is_short = sizes <= MAX_VECTORIZED_SYMBOLS
        counts[run_starts[is_short]] = self._merge_in_lockstep(
            symbols[np.repeat(is_short, sizes)], sizes[is_short]
        )
        for start, size in zip(run_starts[~is_short], sizes[~is_short]):
            counts[start] = self._merge_by_heap(symbols[start : start + size])
        is_unknown = symbols == self.unknown
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], characters[is_unknown], side="right"
        )
        return np.add.reduceat(counts, word_starts)

    def _merge_in_lockstep(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all runs at once and return the token count of each.

        `merged[i]` holds the symbol that merging symbols i and i + 1 would produce.
        """
        token_counts = sizes.copy()
        runs = np.arange(len(sizes))
        merged = self._product(symbols, np.roll(symbols, -1))
        while len(runs):
            ends = np.cumsum(sizes)
            merged[ends - 1] = self.unknown
            # Pack the position into the low bits so that the minimum is the leftmost pair with the lowest rank.
            best = np.minimum.reduceat(
                self.rank_of[merged] << 32 | np.arange(len(symbols)), ends - sizes
            )
            has_merge = best >> 32 != NO_MERGE
            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = merged[positions]
            merged[positions] = self._product(
                symbols[positions], symbols.take(positions + 2, mode="clip")
            )
            merged[positions - 1] = self._product(
                symbols[positions - 1], symbols[positions]
            )
            keep = np.repeat(has_merge, sizes)
            keep[positions + 1] = False
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            merged = merged[keep]
            runs = runs[has_merge]
            sizes = sizes[has_merge] - 1
            token_counts[runs] = sizes
        return token_counts

    def _merge_by_heap(self, run: np.ndarray) -> int:
        """Apply BPE merges to one long run using a min-heap and return its token count."""
        symbols = [self.unknown, *run.tolist(), self.unknown]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap, n_tokens = [], len(run)

        def push_candidate(pos: int) -> None:
            pair = self._pair(symbols[pos], symbols[next_pos[pos]])
            if pair in self.merges:
                heapq.heappush(heap, (self.rank_of.item(self.merges[pair]), pos, pair))

        for pos in range(1, len(run)):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if pair == self._pair(symbols[pos], symbols[right_pos := next_pos[pos]]):
                symbols[pos], symbols[right_pos] = self.merges[pair], self.unknown
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                n_tokens -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return n_tokens

    def _symbols(self, characters: np.ndarray) -> np.ndarray:
        return self.symbol_of.take(characters, mode="clip").astype(np.int64)

    def _pair(self, left, right):
        return left * (self.unknown + 1) + right

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.products[self.pairs.get_indexer(self._pair(left, right))]
