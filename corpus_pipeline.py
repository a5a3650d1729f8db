"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All but the last return the five
columns of `documents` and drop any extra columns. Null text is treated as empty but stays null in the output,
other nulls pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import mixing, queries
from patronage.llm.corpus import (
    DOCUMENT_COLUMNS,
    select_rows_by_key,
    read_table,
    row_key,
)
from patronage.llm.simhash import find_near_duplicates
from patronage.scratch import materialize_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in `sf_dir`. Does not deduplicate."""
    model = queries.fit_quality_classifier(
        read_table(spark, sf_dir, "documents"), sf_dir
    )
    return docs.select(*DOCUMENT_COLUMNS).filter(
        model.score("text") >= queries.MIN_QUALITY
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return select_rows_by_key(
        docs.select(*DOCUMENT_COLUMNS),
        queries.get_exact_dedup_decisions(docs).filter("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    clusters = find_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return select_rows_by_key(docs.select(*DOCUMENT_COLUMNS), clusters.filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row, with its original id, once per epoch that samples it. Rows with no words are never sampled.

    The row that crosses a source's budget is truncated to fit, and its `n_chars` is updated. Identical rows are
    treated as separate documents.
    """
    join_key = F.struct(row_key().alias("row_key"), "lang", "source", "n_chars")
    doc_sizes = docs.select(
        join_key.alias("doc_id"), "source", mixing.word_count("text").alias("size")
    )
    mix = queries.build_weighted_mix(doc_sizes).select(
        F.col("doc_id").alias("identity"), "size", "taken"
    )

    # Identical rows are deduplicated here, and the join restores one row per sampling decision. Casting the join
    # keys to exactly the same type means the text is shuffled only once.
    join_key = join_key.cast(mix.schema["identity"].dataType)
    unique_docs = docs.select(
        *DOCUMENT_COLUMNS, join_key.alias("identity")
    ).dropDuplicates(["identity"])
    sampled_text = F.explode(
        mixing.sampled_texts(F.col("text"), F.col("size"), F.col("taken"))
    )
    mixed = unique_docs.join(mix, "identity").withColumn("taken_text", sampled_text)
    n_chars = F.when(F.col("taken_text") == F.col("text"), F.col("n_chars")).otherwise(
        F.length("taken_text")
    )
    return mixed.withColumns({"text": F.col("taken_text"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences. Rows repeated by mixing are packed once per occurrence."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
