"""Queries that run each corpus operator with its production settings on the full tables of a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import mixing, packing, warc
from patronage.llm.corpus import held_out, sample_labelled_examples, read_table
from patronage.llm.exact_dedup import DigestIndex
from patronage.llm.language import identify_languages, train_language_model
from patronage.llm.quality import QualityModel, score_quality, train_quality_model
from patronage.llm.simhash import find_near_duplicates
from patronage.llm.token_counts import count_document_tokens
from patronage.llm.top_k import quantize, top_k
from patronage.llm.toxicity import score_toxicity, train_toxicity_model
from patronage.scratch import materialize_as_parquet, new_scratch_path

# Each pair is (number of folds, index of the held-out fold).
LABEL_FOLD, LANGUAGE_FOLD = (5, 0), (4, 2)
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's record metadata and full payload size and digest."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records = warc.resolve_revisits(
        warc.read_warc(spark, warc_dir).withColumns(payload_cols), list(payload_cols)
    )
    return records.select(
        "page_id", *payload_cols, "record_type", "refers_to", "problem"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(_load_training_examples(docs, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        *_prediction_columns(MIN_TOXICITY), F.size("mentions").alias("n_mentions")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using prototypes trained on the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(*LANGUAGE_FOLD)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_classifier(docs, data_dir)).select(
        *_prediction_columns(MIN_QUALITY)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_document_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a top-k search over all embeddings, using every fiftieth `vec_id` as a query."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained by exact deduplication, ignoring whitespace differences."""
    decisions = get_exact_dedup_decisions(read_table(spark, data_dir, "documents"))
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _lower_hex("digest").alias("text_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(_lower_hex("fingerprint"), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = build_weighted_mix(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the documents labelled in `data_dir`, excluding the held-out fold."""
    return train_quality_model(_load_training_examples(docs, data_dir, "quality"))


def get_exact_dedup_decisions(docs: DataFrame) -> DataFrame:
    """Deduplicate the documents as the first batch of a new index."""
    spark = docs.sparkSession
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).add(
        docs, batch="documents"
    )


def build_weighted_mix(doc_sizes: DataFrame) -> DataFrame:
    """Build the training mix from rows of `doc_id`, `source` and `size`, using the default source weights."""
    doc_sizes = materialize_as_parquet(doc_sizes)
    targets = mixing.compute_source_targets(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )
    return mixing.mix_sources(doc_sizes, targets)


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, _tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _load_training_examples(docs: DataFrame, data_dir: str, label: str) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return sample_labelled_examples(docs, labels.filter(~held_out(*LABEL_FOLD)), label)


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        held_out(*LABEL_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _lower_hex(value: str) -> Column:
    return F.translate(F.hex(value), "ABCDEF", "abcdef")


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
