"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Spark tokenizes the text and `lexicon` matches tokens to terms. The context window around each mention determines
whether it targets someone or is only quoted. The lexicon can be supplied or learned from labelled examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import empty_if_null
from patronage.llm.lexicon import MAX_TERM_LETTERS, TermTrie
from patronage.scratch import materialize_as_parquet

QUOTATION_MARKS = '"“”„«»'
# A word may have one masking symbol between letters, as in "id!ot". Quotation marks and newlines are tokens too.
TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}]++(?:[*@$!][\p{{L}}\p{{N}}\p{{M}}]++)?|[{QUOTATION_MARKS}\n]"
# Words that address the reader, and words that report or discuss speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself du dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calls quote quoted word words term insult slur "
    "sagte schrieb nannte wort zitat dit écrit traité mot citation dijo escribió llamó palabra cita"
).split()

WINDOW_TOKENS = 5
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 2.0
MAX_TERMS, STEM_LETTERS = 20_000, 5
# Training priors: the expected number of toxic terms, and the ratio of their frequency in toxic versus clean text.
EXPECTED_TERMS, EXPECTED_LIFT = 100, 50
# Intercept and slopes for log(1 + evidence) and log(1 + tokens). One plain mention flags a sentence, but not a page.
DEFAULT_COEFFICIENTS = (-1.0, 7.0, -1.0)

MENTION_SCHEMA = "struct<position: long, word: string, term: string, edits: long, quoted: boolean, evidence: double>"


class Term(NamedTuple):
    """A lower-case word with evidence weights for exact and fuzzy matches. A weight of 0 allowlists the word."""

    word: str
    weight: float = 1.0
    misspelt_weight: float = 0.8

    @property
    def tolerance(self) -> int:
        """Maximum edit distance: 1 for 4+ letters and 2 for 9+, since short words cause too many false positives."""
        return (
            (len(self.word) >= 4) + (len(self.word) >= 9)
            if self.weight and self.misspelt_weight
            else 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map a text's evidence and length to a probability."""

    terms: Sequence[Term]
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    def scan(self, text: Column | str) -> Column:
        """Return a struct column with the text's token count (`tokens`) and lexicon matches (`mentions`)."""
        trie = _build_trie(self.terms)
        term_words = pa.array([term.word for term in self.terms], pa.string())
        weights = np.array(
            [*((term.weight, term.misspelt_weight) for term in self.terms), (0, 0)],
            np.float64,
        )

        @F.arrow_udf(f"tokens long, mentions array<{MENTION_SCHEMA}>")
        def find_mentions(documents: pa.Array) -> pa.Array:
            token_counts = pc.list_value_length(documents).to_numpy().astype(np.int64)
            doc_offsets = np.append(0, np.cumsum(token_counts))
            tokens = documents.flatten().dictionary_encode()
            term_ids, edits = _match_in_batches(trie, tokens.dictionary)
            word_weights = weights[term_ids, np.sign(edits)]
            token_ids = tokens.indices.to_numpy()
            mention_idx = np.flatnonzero((word_weights > 0)[token_ids])
            positions, is_quoted, context_weights = _compute_context_features(
                tokens, doc_offsets, mention_idx
            )
            word_ids = token_ids[mention_idx]
            evidence = word_weights[word_ids] * context_weights
            mentions = pa.StructArray.from_arrays(
                [
                    positions,
                    tokens.dictionary.take(word_ids),
                    term_words.take(term_ids[word_ids]),
                    edits[word_ids],
                    is_quoted,
                    evidence,
                ],
                ["position", "word", "term", "edits", "quoted", "evidence"],
            )
            mentions_by_doc = pa.ListArray.from_arrays(
                np.searchsorted(mention_idx, doc_offsets), mentions
            )
            return pa.StructArray.from_arrays(
                [token_counts, mentions_by_doc], ["tokens", "mentions"]
            )

        return find_mentions(_tokenize(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, toxicity `score` from 0 to 1, and the `mentions` that explain the score.

    Text without mentions scores 0, including null and empty text. A word equally close to several terms matches the
    first. Duplicate rows and rows with a null id are kept, and empty input produces empty output.
    """
    scanned = docs.select("doc_id", model.scan("text").alias("scan"))
    log_evidence, log_length = _features()
    intercept, evidence_coef, length_coef = model.coefficients
    probability = 1 / (
        1
        + F.exp(-(intercept + evidence_coef * log_evidence + length_coef * log_length))
    )
    return scanned.select(
        "doc_id",
        F.when(log_evidence > 0, probability).otherwise(0.0).alias("score"),
        "scan.mentions",
    )


def train_toxicity_model(
    examples: DataFrame, known_terms: Sequence[Term] = (), max_terms: int = MAX_TERMS
) -> ToxicityModel:
    """Train a model on `text` and a boolean `label`, extending `known_terms` and fitting the calibration curve.

    Adds up to `max_terms` toxic terms and up to `max_terms` allowlisted words that only resemble a term. Unlabelled
    rows are ignored. If either class has no examples, the model contains only the known terms.
    """
    examples = materialize_as_parquet(
        examples.select("text", "label").filter(F.isnotnull("label"))
    )
    counts = materialize_as_parquet(_count_words_by_label(examples))
    vocab_size, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(known_terms)

    toxic_fraction = n_toxic / (n_toxic + n_clean)
    known_words = {term.word for term in known_terms}
    learned_terms = _select_toxic_terms(counts, vocab_size, toxic_fraction, max_terms)
    terms = [
        *known_terms,
        *(term for term in learned_terms if term.word not in known_words),
    ]
    terms = _calibrate_fuzzy_matches(terms, counts, toxic_fraction, max_terms)
    return ToxicityModel(
        terms,
        _fit_calibration_curve(
            examples.select("label", ToxicityModel(terms).scan("text").alias("scan"))
        ),
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(empty_if_null(text)), F.lit(TOKEN_PATTERN), 0)


def _features() -> tuple[Column, Column]:
    evidence = F.aggregate("scan.mentions.evidence", F.lit(0.0), lambda acc, x: acc + x)
    return F.log1p(evidence), F.log1p("scan.tokens")


def _build_trie(terms: Sequence[Term]) -> TermTrie:
    return TermTrie([term.word for term in terms], [term.tolerance for term in terms])


def _match_in_batches(
    trie: TermTrie, words: pa.Array, batch_size: int = 1 << 16
) -> np.ndarray:
    starts = range(0, len(words) + 1, batch_size)
    return np.hstack(
        [trie.match(words[start : start + batch_size].to_pylist()) for start in starts]
    )


def _compute_context_features(
    tokens: pa.DictionaryArray, doc_offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the position within its document, the quoted flag and the context weight of each token at `indices`."""

    def find_positions(words: Sequence[str]) -> np.ndarray:
        is_match = pc.is_in(tokens.dictionary, pa.array(list(words))).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(is_match[tokens.indices.to_numpy()])

    def count_in_range(
        positions: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(positions, end) - np.searchsorted(positions, start)

    line_offsets = np.union1d(doc_offsets, find_positions("\n"))
    line_idx = np.searchsorted(line_offsets, indices, side="right")
    line_start = line_offsets[line_idx - 1]
    line_end = line_offsets[line_idx]
    start = np.maximum(indices - WINDOW_TOKENS, line_start)
    end = np.minimum(indices + WINDOW_TOKENS + 1, line_end)

    quotes = find_positions(QUOTATION_MARKS)
    is_quoted = (count_in_range(quotes, line_start, indices) % 2 == 1) & (
        count_in_range(quotes, indices, line_end) > 0
    )
    is_addressed = ~is_quoted & (
        count_in_range(find_positions(SECOND_PERSON_WORDS), start, end) > 0
    )
    is_reported = count_in_range(find_positions(REPORTED_SPEECH_WORDS), start, end) > 0
    position_in_doc = (
        indices - doc_offsets[np.searchsorted(doc_offsets, indices, side="right") - 1]
    )
    return (
        position_in_doc,
        is_quoted,
        QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed,
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` in `clean` and `toxic` text.

    Toxic occurrences are deduplicated by their adjacent tokens, so that duplicates of one text do not make all of
    its words look toxic.
    """

    def build_occurrence(word: Column, idx: Column) -> Column:
        prev_token = F.get("tokens", idx - 1)
        next_token = F.get("tokens", idx + 1)
        context_hash = F.when(F.col("label"), F.hash(prev_token, next_token))
        return F.struct(
            word.alias("word"),
            word.eqNullSafe(prev_token).alias("echo"),
            context_hash.alias("neighbours"),
        )

    tokenized = examples.select("label", _tokenize("text").alias("tokens"))
    occurrences = tokenized.select(F.inline(F.transform("tokens", build_occurrence)))
    words = occurrences.filter(
        ~F.col("echo") & ~F.col("word").isin(*QUOTATION_MARKS, "\n")
    )
    return words.groupBy("word").agg(
        F.count_distinct("neighbours").alias("toxic"),
        F.count_if(F.isnull("neighbours")).alias("clean"),
    )


def _select_toxic_terms(
    counts: DataFrame, vocab_size: int, toxic_fraction: float, max_terms: int
) -> list[Term]:
    """Select the words with positive posterior log-odds of being toxic, given their toxic and clean counts.

    A rare word form gets even prior odds if the other words with the same stem are likely toxic in aggregate.
    """
    log_normalizer = math.log(1 + (EXPECTED_LIFT - 1) * toxic_fraction)
    prior = math.log(min(EXPECTED_TERMS / vocab_size, 0.01))
    evidence = (
        F.col("toxic") * (math.log(EXPECTED_LIFT) - log_normalizer)
        - F.col("clean") * log_normalizer
    )
    words = counts.withColumn("stem", F.left("word", F.lit(STEM_LETTERS)))
    stems = words.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    stems = stems.filter(evidence + prior > 0).select(
        "stem", evidence.alias("stem_evidence")
    )
    log_odds = evidence + F.when(
        F.col("stem_evidence") - evidence + prior > 0, 0.0
    ).otherwise(prior)
    candidates = words.filter(
        (evidence > 0) & (F.length("word") <= MAX_TERM_LETTERS)
    ).join(stems, "stem", "left")
    top_terms = (
        candidates.filter(log_odds > 0)
        .orderBy(F.desc(log_odds), "word")
        .limit(max_terms)
    )
    return [
        Term(*row)
        for row in top_terms.select("word", 1 / (1 + F.exp(-log_odds))).collect()
    ]


def _calibrate_fuzzy_matches(
    terms: list[Term], counts: DataFrame, toxic_fraction: float, max_allowlisted: int
) -> list[Term]:
    """Allowlist benign fuzzy matches, and rescale each term's misspelling weight by the label counts of the rest."""
    trie = _build_trie(terms)

    @F.arrow_udf("long")
    def find_fuzzy_match(words: pa.Array) -> pa.Array:
        term_ids, edits = _match_in_batches(trie, words)
        return pa.array(term_ids, mask=edits == 0)

    matches = materialize_as_parquet(
        counts.withColumn(
            "term", find_fuzzy_match.asNondeterministic()("word")
        ).dropna()
    )
    is_benign = (F.col("clean") >= F.greatest("toxic", F.lit(2))) & (
        F.length("word") <= MAX_TERM_LETTERS
    )
    allowlist = (
        matches.filter(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(max_allowlisted)
        .select("word")
        .collect()
    )
    term_counts = (
        matches.filter(~is_benign)
        .groupBy("term")
        .agg(F.sum("toxic"), F.sum("clean"))
        .collect()
    )
    # Fraction of occurrences not explained by benign usage, smoothed with a pseudocount of one misspelling.
    misspelling_rates = {
        term_id: max(1 - n_clean / (1 - toxic_fraction) / (n_toxic + n_clean + 1), 0)
        for term_id, n_toxic, n_clean in term_counts
    }
    reweighted_terms = (
        term._replace(
            misspelt_weight=term.weight
            * term.misspelt_weight
            * misspelling_rates.get(term_id, 1)
        )
        for term_id, term in enumerate(terms)
    )
    return [*reweighted_terms, *(Term(row.word, 0, 0) for row in allowlist)]


def _fit_calibration_curve(scanned: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the default coefficients.

    The two log features are binned first, which bounds the number of rows collected to the driver.
    """
    log_evidence, log_length = _features()
    bins = scanned.groupBy(
        F.ceil(log_evidence * 20) / 20,
        F.round(log_length, 1),
        F.col("label").cast("int"),
    ).count()
    bins = np.array(bins.collect(), np.float64).reshape(-1, 4)
    bins = np.unique(bins[bins[:, 0] > 0], axis=0)
    features = np.column_stack([np.ones(len(bins)), bins[:, :2]])
    labels = bins[:, 2]
    counts = bins[:, 3]

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + ((candidate - DEFAULT_COEFFICIENTS) ** 2).sum() / 2
        )

    coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = (
            features.T @ (counts * (predicted - labels))
            + coefficients
            - DEFAULT_COEFFICIENTS
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(12)), key=loss
        )
    return tuple(coefficients.tolist())
