import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm.corpus import DOCUMENT_COLUMNS, read_table
from patronage.scratch import materialize_as_parquet
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.texts import EDGE_CASE_ROWS

FULL_DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


def remove_whitespace(text):
    return b"".join((text or "").encode().split())


def size(rows):
    return sum(len((row[1] or "").encode().split()) for row in rows)


@pytest.fixture(scope="module")
def corpus(samples):
    return f"{samples}/sf0.001"


def test_each_stage_processes_previous_stage_output(spark, corpus, frame):
    docs, labels = (
        read_table(spark, corpus, table) for table in ("documents", "labels")
    )
    original = (
        docs.join(labels.filter("quality = 1"), "doc_id")
        .orderBy(F.desc("n_chars"), "doc_id")
        .first()
    )
    injected_docs = {
        901: " | ".join(original.text.split()),
        902: original.text,
        903: original.text + " more",
    }
    docs = docs.unionByName(
        frame(
            FULL_DOCUMENT_SCHEMA,
            *((*row, None, None, None) for row in injected_docs.items()),
        )
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, corpus))
        results.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, packed = results

    assert [
        {row.doc_id for row in rows} & set(injected_docs) for rows in results[:3]
    ] == [{902, 903}, {903}, set()]
    assert {row.doc_id for row in labels.filter("quality = 1").collect()} <= {
        row.doc_id for row in filtered
    }
    assert sorted(remove_whitespace(row.text) for row in exact_deduped) == sorted(
        {remove_whitespace(row.text) for row in filtered}
    )
    assert set(near_deduped) < set(exact_deduped) < set(filtered)
    assert size(mixed) == pytest.approx(1.5 * size(near_deduped), abs=10)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus, cluttered, name, stage
):
    rows = [
        (doc_id, text, None, "web" if text else None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    result = stage(spark, cluttered(FULL_DOCUMENT_SCHEMA, *rows), corpus)
    output_rows = result.collect()
    match name:
        case "best_fit_packing":
            assert sum(row.piece == 0 for row in output_rows) == len(rows)
        case "source_mixing":
            assert size(output_rows) == pytest.approx(1.5 * size(rows), abs=1)
        case "quality_classifier":
            assert Counter(map(tuple, output_rows)) <= Counter(rows)
        case _:
            assert_same_rows(
                [[remove_whitespace(row.text)] for row in output_rows],
                zip({remove_whitespace(row[1]) for row in rows}),
            )
    assert name == "best_fit_packing" or result.columns == list(DOCUMENT_COLUMNS)
    assert stage(spark, cluttered(FULL_DOCUMENT_SCHEMA), corpus).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_stage_shuffles_texts_only_once(spark, corpus, name, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(
        stage(session, read_table(session, corpus, "documents"), corpus)
    )
    expected_shuffles = 2  # One for the texts and one for the decisions.
    assert (
        len(re.findall(r"hashpartitioning\((row_key|identity)", plan))
        == expected_shuffles
    )
    assert "hashpartitioning(cast" not in plan
