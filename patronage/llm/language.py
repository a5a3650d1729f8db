"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar vector. An n-gram vector binds its letter vectors, each rotated by its
position, and a text's profile bundles (sums) its n-gram vectors. A language's prototype bundles the profiles
of its training texts. All values are integers, so results do not depend on how the rows are partitioned.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import code_points, batch_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
LETTER_BITS = 15
WORD_SEPARATOR = 0
TEXTS_AT_ONCE = 128
NGRAMS_AT_ONCE = 256
TRAINING_BYTES_AT_ONCE = 4 << 20


class LanguageProfileEncoder:
    """Encodes texts as profiles, ignoring case and treating each run of non-letters as one word separator."""

    def __init__(self, dimensions: int = 2048, ngram: int = 3, seed: int = 0):
        if dimensions % 8 or not 1 <= ngram <= 63 // LETTER_BITS:
            raise ValueError(
                "Dimensions must be a multiple of 8, and n-grams have one to four letters."
            )
        self.dimensions = dimensions
        self.ngram = ngram
        self.seed = seed
        letters = [
            letter for letter in map(chr, range(sys.maxunicode + 1)) if letter.isalpha()
        ]
        self.slot_of = np.full(ord(letters[-1]) + 2, WORD_SEPARATOR, np.uint16)
        self.slot_of[list(map(ord, letters))] = [
            ord(x.lower()[0]) % (2**LETTER_BITS - 1) + 1 for x in letters
        ]

    def letter_vectors(self) -> np.ndarray:
        """Return one bit-packed vector per letter. A set bit represents -1, so binding is an XOR."""
        random_bits = np.random.PCG64(self.seed).random_raw(
            2**LETTER_BITS * self.dimensions // 64
        )
        return random_bits.astype("<u8").view(np.uint8).reshape(2**LETTER_BITS, -1)

    def ngrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct n-grams and their weights, using log-scaled counts to dampen repetition."""
        letter_ids = self.slot_of.take(code_points(f" {text} "), mode="clip")
        letter_ids = letter_ids[1:][
            (letter_ids[1:] != WORD_SEPARATOR) | (letter_ids[:-1] != WORD_SEPARATOR)
        ].astype(np.int64)
        keys = letter_ids.copy()
        for offset in range(1, self.ngram):
            keys[offset:] |= letter_ids[:-offset] << offset * LETTER_BITS
        keys, counts = np.unique(keys, return_counts=True)
        return keys, np.frexp(counts)[1]

    def bundle(
        self, texts: list[str], group_ids: np.ndarray, letter_vectors: np.ndarray
    ) -> np.ndarray:
        """Return a matrix whose row i is the sum of the profiles of the texts with group id i."""
        keys, weights = zip(*map(self.ngrams, texts))
        rows = np.repeat(group_ids, [len(text_keys) for text_keys in keys])
        keys, weights = np.concatenate(keys), np.concatenate(weights)
        order = np.argsort(keys)
        keys, weights, rows = keys[order], weights[order], rows[order]
        is_first = np.diff(keys, prepend=-1) != 0
        unique_keys = keys[is_first]
        columns = np.cumsum(is_first) - 1

        bundles = np.zeros(
            (group_ids.max() + 1, self.dimensions),
            np.float32 if weights.sum() < 2**24 else np.float64,
        )
        for start in range(0, len(unique_keys), NGRAMS_AT_ONCE):
            key_batch = unique_keys[start : start + NGRAMS_AT_ONCE]
            ngram_vectors = np.zeros(
                (len(key_batch), letter_vectors.shape[1]), np.uint8
            )
            for offset in range(self.ngram):
                ngram_vectors ^= np.roll(
                    letter_vectors[
                        (key_batch >> offset * LETTER_BITS) % 2**LETTER_BITS
                    ],
                    offset,
                    axis=1,
                )
            entries = slice(*np.searchsorted(columns, [start, start + NGRAMS_AT_ONCE]))
            flat_indices = rows[entries] * len(key_batch) + columns[entries] - start
            weight_matrix = np.bincount(
                flat_indices, weights[entries], len(bundles) * len(key_batch)
            ).reshape(len(bundles), -1)
            bundles += weight_matrix.astype(bundles.dtype) @ np.unpackbits(
                ngram_vectors, axis=1
            ).astype(bundles.dtype)
        return np.bincount(rows, weights, len(bundles))[:, None] - 2.0 * bundles


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-prototype classifier with one prototype per language, sorted by language name."""

    encoder: LanguageProfileEncoder
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` (the nearest prototype's language) and `score` (cosine similarity, 0 to 1).

        Ties are broken by language name. Null text, text with no letters, or a model with no languages gives `und` and 0.
        """
        encoder = self.encoder
        prototypes = self.prototypes
        labels = pa.array([UNDETERMINED, *self.languages])

        @F.arrow_udf("lang_pred string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            letter_vectors = encoder.letter_vectors()
            label_indices = np.zeros(len(texts), np.int64)
            scores = np.zeros(len(texts))
            for start in range(0, len(texts) if len(prototypes) else 0, TEXTS_AT_ONCE):
                rows = slice(start, start + TEXTS_AT_ONCE)
                text_batch = texts[rows].fill_null("").to_pylist()
                profiles = encoder.bundle(
                    text_batch, np.arange(len(text_batch)), letter_vectors
                )
                similarities = _cosine_similarities(profiles, prototypes)
                label_indices[rows] = np.where(
                    profiles.any(axis=1), similarities.argmax(axis=1) + 1, 0
                )
                scores[rows] = similarities.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
            )

        return nearest_language(text)


def train_language_model(
    examples: DataFrame, encoder: LanguageProfileEncoder | None = None
) -> LanguageModel:
    """Train one prototype per `lang` by summing the profiles of the full `text` of its examples.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Raises `ValueError` for
    more than `MAX_LANGUAGES` languages, because the prototypes are sent to every task.
    """
    encoder = encoder or LanguageProfileEncoder()
    examples = examples.select("lang", "text").filter(F.isnotnull("lang"))
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    language_to_id = {
        language: language_id for language_id, language in enumerate(languages)
    }

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_vectors = encoder.letter_vectors()
        sums = np.zeros((len(language_to_id), encoder.dimensions), np.int64)
        for batch in batches:
            language_ids = map(language_to_id.get, batch["lang"].to_pylist())
            for texts in batch_texts(batch["text"], TRAINING_BYTES_AT_ONCE):
                bundles = encoder.bundle(
                    texts,
                    np.fromiter(language_ids, np.int64, len(texts)),
                    letter_vectors,
                )
                sums[: len(bundles)] += bundles.astype(np.int64)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    partial_sums = examples.mapInArrow(sum_partition_profiles, "cell long, amount long")
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    nonzero_mask = prototypes.any(axis=1)
    return LanguageModel(
        encoder,
        [name for name, is_nonzero in zip(languages, nonzero_mask) if is_nonzero],
        prototypes[nonzero_mask],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` per row, including duplicates and null ids. Empty input is allowed."""
    return docs.select("doc_id", model.predict("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def _cosine_similarities(profiles: np.ndarray, prototypes: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    return profiles @ prototypes.T / np.maximum(norm_products, 1)
