"""Tests for the corpus queries against the sample corpus."""

import inspect
import zlib

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.llm import duckdb_sql, queries
from patronage.llm.corpus import read_table
from patronage.session import run_concurrently
from tests.comparing import assert_matches_sql, assert_same_rows, parametrize_queries
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )


@parametrize_queries(
    {
        queries.archived_pages: duckdb_sql.ARCHIVED_PAGES,
        queries.nearest_embeddings: duckdb_sql.NEAREST_EMBEDDINGS,
        queries.exact_duplicates: duckdb_sql.EXACT_DUPLICATES,
    }
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    assert_matches_sql(query(spark, sample), sample, sql)


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_fold_without_label_leakage(
    spark, sample, tmp_path, query, label, least
):
    labels = read_table(spark, sample, "labels")
    scores = query(spark, sample)
    predictions = scores.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [row.predicted == row[label] for row in predictions if row.held_out]
    assert sum(is_correct) / len(is_correct) >= least

    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col(label)
    ).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scores)


def test_language_identification_is_accurate_on_held_out_fold(spark, sample):
    predictions = (
        queries.document_languages(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.99


def test_token_counts(spark, sample, texts, tokenizers_dir):
    reference_tokenizer = SentencePieceProcessor(
        model_file=f"{tokenizers_dir}/piece_bpe_32k.model"
    )
    counts = {
        doc_id: len(reference_tokenizer.encode(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, sample), expected)


def test_fingerprints_are_sixteen_hex_digits(spark, sample, texts):
    for row in queries.near_duplicate_groups(spark, sample).collect()[::10]:
        assert (
            row.fingerprint == f"{reference_fingerprint(texts[row.doc_id]):016x}"
            and row.component_id <= row.doc_id
        )


def test_source_mix_is_150_percent_of_corpus_size(spark, sample):
    corpus_size, sampled_size = (
        queries.source_mix(spark, sample).agg(F.sum("size"), F.sum("taken")).first()
    )
    assert sampled_size == pytest.approx(1.5 * corpus_size, abs=10)


def test_sequences_are_nearly_full(spark, sample):
    sequence_lengths = (
        queries.packed_documents(spark, sample)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
    )
    mean_length, max_length = sequence_lengths.agg(
        F.avg("tokens"), F.max("tokens")
    ).first()
    assert mean_length > 1020 and max_length == 1024


def test_every_query_handles_empty_tables(spark, sample, tmp_path):
    for table in ("documents", "labels", "pages", "embeddings"):
        read_table(spark, sample, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    functions = [
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    ]
    query_functions = [
        query
        for query in functions
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    ]
    assert (
        run_concurrently(
            spark, lambda query: query(spark, str(tmp_path)).count(), query_functions
        )
        == [0] * 10
    )
