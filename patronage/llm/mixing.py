"""Sample sources to target weights with exact word counts, using only DataFrame operations.

Each source's budget is split into full epochs and a remainder. Its documents are shuffled by hash, and distributed
prefix sums of their sizes select the remainder from the start of that order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import WHITESPACE_CHARS, empty_if_null
from patronage.llm.salting import shuffled_prefix_sums
from patronage.operators.joins import null_safe_join
from patronage.operators.running import with_running_aggregates
from patronage.scratch import materialize_as_parquet


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null text."""
    return F.regexp_count(empty_if_null(text), F.lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def assign_round_robin_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return `source` and `weight`, assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    sources = materialize_as_parquet(doc_sizes.select("source").distinct())
    ranked = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], sums={"rank": F.lit(1)}
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        F.col("rank") % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Return `source_size` and `target` per `source`, allocating `share` of the total size in proportion to `weight`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by weight. Null is
    treated as a regular source. Multiple weights for a source are summed; without a positive weight its target is 0.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(_non_negative_size()).alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    limits = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * float(max_epochs),
    }
    sources = materialize_as_parquet(
        null_safe_join(source_sizes, weights, ["source"], "left").withColumns(limits)
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Sources reach their caps in order of cap / weight. Assuming that only the preceding sources are capped never
    # overestimates the allocation per unit of weight, so the true value is the maximum of these estimates.
    running_totals = with_running_aggregates(
        sources.filter(F.col("weight") > 0),
        [],
        [F.col("cap") / F.col("weight"), "source"],
        sums={"capped": F.col("cap"), "capped_weight": F.col("weight")},
    )
    uncapped_weight = F.greatest(F.lit(total_weight) - F.col("capped_weight"), "weight")
    size_per_weight = (
        running_totals.agg(
            F.max((share * (total_size or 0) - F.col("capped")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * size_per_weight).alias("target"),
    )


def mix_sources(doc_sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Compute how much to sample from each row of `doc_id`, `source` and `size`. `doc_sizes` is scanned twice.

    Returns those columns plus `source_size`, `target` and `taken`, the sampled size across all epochs. `taken` sums
    to each source's rounded target, so at most one row per source is truncated. A null size is treated as 0 and is
    not sampled. Each row is a separate document, including duplicates and null ids. Empty input returns no rows.
    """
    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    epoch_budgets = targets.withColumns(
        {
            "epochs": F.call_function("div", budget, source_size),
            "rest": budget % source_size,
        }
    )
    docs = doc_sizes.select("doc_id", "source", _non_negative_size().alias("size"))
    prefix_sums = shuffled_prefix_sums(
        docs, "source", "size", ["doc_id", "size"], epoch_budgets, seed
    )
    partial_epoch_size = F.greatest(
        F.least(F.col("rest") - F.col("before"), "size"), F.lit(0)
    )
    sampled_size = F.col("epochs") * F.col("size") + partial_epoch_size
    return prefix_sums.select(
        *docs.columns, "source_size", "target", sampled_size.alias("taken")
    )


def sampled_texts(text: Column, size: Column, sampled_size: Column) -> Column:
    """Return an array with one copy of the text per full epoch, plus a truncated copy for any remaining words."""
    size = F.greatest(size, F.lit(1))
    full_copies = F.array_repeat(
        text, F.call_function("div", sampled_size, size).cast("int")
    )
    # Possessive quantifiers match iteratively, whereas greedy ones would recurse once per word.
    prefix_regex = F.format_string(
        f"^(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{%d}}+",
        sampled_size % size,
    )
    return F.when(
        sampled_size % size > 0,
        F.array_append(full_copies, F.regexp_substr(text, prefix_regex)),
    ).otherwise(full_copies)


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))
