import hashlib

import pytest

from patronage.llm.corpus import select_rows_by_key
from patronage.llm.exact_dedup import DigestIndex
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.texts import EDGE_CASE_ROWS

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=4)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(index, documents):
    docs = documents(
        (1, "ab"),
        (3, "a b"),
        (2, "a\x0bb"),
        (4, "a b"),
        (5, "AB"),
        (6, None),
        (7, ""),
        (None, " "),
    )
    assert_same_rows(
        index.add(docs, "first").select(*DEDUP_COLUMNS),
        [
            *((doc_id, 2, 3, doc_id == 2) for doc_id in (1, 2, 3)),
            *((doc_id, doc_id, 1, True) for doc_id in (4, 5)),
            *((doc_id, None, 3, doc_id is None) for doc_id in (6, 7, None)),
        ],
    )


def test_keeps_one_row_per_digest_for_edge_cases(index, documents):
    docs = documents(*EDGE_CASE_ROWS)
    decisions = index.add(docs, "first")
    digests = [
        hashlib.sha256(b"".join((text or "").encode().split())).digest()
        for _, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        decisions.select("doc_id", "digest"),
        zip([doc_id for doc_id, _ in EDGE_CASE_ROWS], digests),
    )
    assert sorted(row.digest for row in decisions.filter("kept").collect()) == sorted(
        set(digests)
    )
    deduplicated = select_rows_by_key(docs, decisions.filter("kept"))
    assert (deduplicated.columns, deduplicated.count()) == (
        docs.columns,
        len(set(digests)),
    )


def test_reopened_index_retains_earlier_batches_and_add_is_idempotent(
    spark, tmp_path, index, documents
):
    index.add(documents((5, "old"), (6, "delivered twice")), "monday")
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, str(tmp_path / "index"), buckets=99)
    for _ in range(2):
        decisions = reopened.add(
            documents((1, "o l d"), (6, "delivered twice"), (7, "new"), (8, "new")),
            "tuesday",
        )
        expected = [
            (1, 5, 1, False),
            (6, 6, 1, False),
            (7, 7, 2, True),
            (8, 7, 2, False),
        ]
        assert_same_rows(decisions.select(*DEDUP_COLUMNS), expected)
    assert reopened.buckets == 4
    assert_same_rows(
        reopened.entries().select("keep_id", "batch"),
        [(5, "monday"), (6, "monday"), (7, "tuesday")],
    )


def test_index_uses_bucketed_sort_merge_join_without_python_udfs(index, documents):
    plan = physical_plan(index.add(documents((1, "a"), (2, "b")), "first"))
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_compacted_index_has_one_file_per_bucket(tmp_path, index, documents):
    for batch in range(2):
        index.add(
            documents(*((doc_id, f"{batch}-{doc_id}") for doc_id in range(40))),
            str(batch),
        )
    compacted = index.compacted(str(tmp_path / "copy"), buckets=2)
    assert_same_rows(compacted.entries(), index.entries())
    assert len(compacted.entries().inputFiles()) == 2
    with pytest.raises(FileExistsError):
        index.compacted(str(tmp_path / "copy"))


def test_empty_input(index, documents):
    assert index.add(documents(), "first").isEmpty()
