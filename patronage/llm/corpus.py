"""Helpers for reading corpus tables, assigning training folds, and sampling and selecting rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.scratch import materialize_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Contents of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_EXAMPLES = 50_000


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` maps to this fold. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `text` and a boolean `label` for the `max_examples` labelled documents with the lowest id hashes.

    The limit allows the labels to be broadcast, so only the sampled texts are shuffled. Null ids and null labels
    are dropped, an id with several labels takes the maximum, and (text, label) pairs are deduplicated.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label).cast("int") > 0).alias("label")
    ).dropna()
    label_per_doc = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = materialize_as_parquet(
        label_per_doc.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Pre-filter with a loose threshold; otherwise every task would send a full-size sample to the global limit.
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        matched_labels.filter(
            hash_fraction * matched_labels.count() <= 2 * max_examples + 100
        )
        .orderBy(hash_fraction, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", empty_if_null("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.select("text", "label").distinct()


def row_key() -> Column:
    """Return a composite key of the id and a text hash, to distinguish rows with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per `row_key` in `selected_keys`. Among duplicates, keep the row whose JSON sorts first."""
    # Cast to the exact key type so that the join and the window share a single shuffle of the texts.
    keyed = docs.select(
        row_key().cast(selected_keys.schema["row_key"].dataType).alias("row_key"),
        F.struct("*").alias("row"),
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    matched = keyed.join(selected_keys.select("row_key"), "row_key", "left_semi")
    return (
        matched.withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select("row.*")
    )
