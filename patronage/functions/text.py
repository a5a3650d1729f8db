"""Text normalization and tokenization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word, or a single symbol such as an emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}']++|\p{So}"
# Clause delimiters: punctuation, line breaks or repeated whitespace.
CLAUSE_END_PATTERN = r"[.,;:!?\r\n]++|\s{2,}"


def strip_accents(text: Column) -> Column:
    """Normalize the text to NFD and remove combining marks. Spark has no built-in for this."""

    @F.pandas_udf("string")
    def strip_marks(texts: pd.Series) -> pd.Series:
        def strip(value: str) -> str:
            return "".join(
                char for char in value if unicodedata.category(char)[0] != "M"
            )

        return texts.str.normalize("NFD").map(strip, na_action="ignore")

    # Mark the UDF nondeterministic to prevent predicate pushdown, which would send every raw row through Python.
    return strip_marks.asNondeterministic()(text)


def normalize_place_name(name: Column) -> Column:
    """Lowercase a place name, strip accents and normalize whitespace."""
    return F.trim(F.regexp_replace(F.lower(strip_accents(name)), r"\s+", " "))


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words and symbols, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def split_clauses(text: Column) -> Column:
    """Split text on punctuation, line breaks and repeated whitespace."""
    return F.split(text, CLAUSE_END_PATTERN)


def bigrams(words: Column) -> Column:
    """Return pairs of adjacent words, so that "not good" can be distinguished from "good"."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    )


def ngrams(words: Column, max_words: int) -> Column:
    """Return all n-grams of 1 to `max_words` words as space-separated strings."""

    def ngrams_at(_: Column, index: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.size(words) - index, F.lit(max_words)))
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(words, index + 1, length), " ")
        )

    return F.flatten(F.transform(words, ngrams_at))
