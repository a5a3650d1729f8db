import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from patronage import Namespace
from patronage.sources.files import write_text_atomically, read_text
from patronage.sources.tables import BatchTable, Partitioning
from tests.comparing import assert_same_rows, reads_only_part_of

ROW_SCHEMA = "key string, month string, value int"
MONTH_PARTITIONING = Partitioning("part", "month")


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", F.expr("if(value > 0, value, raise_error('cut'))")
    )


@pytest.fixture
def months(namespace, frame):
    table = namespace.partitioned_table("things", MONTH_PARTITIONING)
    table.overwrite(
        frame(ROW_SCHEMA, ("a", "jan", 1), ("b", "feb", 2), ("c", "mar", 3))
    )
    return table


def test_overwrite_supports_self_reference_and_schema_changes(namespace, frame):
    table = namespace.table("things")
    original_df = table.overwrite(frame("value int", [1]))
    table.overwrite(namespace.read("things").selectExpr("value + 1 AS value"))
    assert_same_rows(namespace.read("things"), [(2,)])
    table.overwrite(frame("name string", ["x"]))
    assert [row.asDict() for row in namespace.read("things").collect()] == [
        {"name": "x"}
    ]
    assert_same_rows(original_df, [(1,)])
    assert len(table.unused_folders()) == 2


def test_reading_missing_table_raises(namespace):
    assert not namespace.table("things").exists()
    with pytest.raises(FileNotFoundError):
        namespace.table("things").read()


def test_failed_write_leaves_table_unchanged(months, namespace, frame):
    original_rows = months.read().collect()
    with pytest.raises(SparkRuntimeException, match="cut"):
        months.replace_partitions(
            with_failing_column(frame(ROW_SCHEMA, ("a", "jan", 5), ("b", "feb", 0))),
            ["jan", "feb"],
        )
    assert_same_rows(months.read(), original_rows)
    assert_same_rows(namespace.read("things").drop("part"), original_rows)


def test_replace_partitions_does_not_rewrite_other_partitions(months, namespace, frame):
    march_files = months.read_partitions(["mar"]).inputFiles()
    months.replace_partitions(frame(ROW_SCHEMA, ("d", "jan", 4)), ["jan", "feb"])
    assert_same_rows(
        namespace.read("things"), [("d", "jan", 4, "jan"), ("c", "mar", 3, "mar")]
    )
    assert months.labels() == ["jan", "mar"]
    assert months.read_partitions(["mar"]).inputFiles() == march_files
    assert sorted(folder.rpartition("=")[2] for folder in months.unused_folders()) == [
        "feb",
        "jan",
    ]


def test_merge_upserts_key_that_changes_partition(months, frame):
    months.merge(
        frame(ROW_SCHEMA, ("a", "feb", 9), ("d", "apr", 4)), ["key"], keys_move=True
    )
    assert_same_rows(
        months.read(),
        [("a", "feb", 9), ("b", "feb", 2), ("c", "mar", 3), ("d", "apr", 4)],
    )


def test_replace_partitions_rejects_partition_and_type_mismatches(months, frame):
    with pytest.raises(ValueError, match="outside"):
        months.replace_partitions(frame(ROW_SCHEMA, ("a", "feb", 1)), ["jan"])
    with pytest.raises(ValueError, match="type of value"):
        months.replace_partitions(
            frame("key string, month string, value string", ("a", "jan", "1")), ["jan"]
        )


def test_batch_append_is_idempotent_and_allows_new_columns(namespace, frame):
    table = namespace.batch_table("things")
    table.append(frame("value int", [1]), 0)
    for _ in range(2):
        table.append(frame("value int, note string", (2, "x")), 1)
    assert_same_rows(
        namespace.read("things").select("value", "note", "batch_id"),
        [(1, None, 0), (2, "x", 1)],
    )


def test_older_batches_are_compacted_without_data_loss(spark, tmp_path, frame):
    table = BatchTable(spark, str(tmp_path), batches_per_folder=2)
    for batch_id in (0, 1, 2, 2, 5, 6):
        table.append(frame("value int", [batch_id]), batch_id)
    assert table.labels() == ["6", "before-2", "before-6"]
    assert_same_rows(
        table.read(), [(batch_id, batch_id) for batch_id in (0, 1, 2, 5, 6)]
    )


def test_replace_keys_deletes_omitted_rows_and_reads_only_matching_buckets(
    namespace, frame
):
    rows = [(key, "jan", 1) for key in [None, *"abcdefghijklmnop"]]
    namespace.bucketed_table("things", "key", buckets=8).overwrite(
        frame(ROW_SCHEMA, *rows, ("a", "feb", 2))
    )
    reopened_table = namespace.bucketed_table("things", "key", buckets=3)
    keys_df = frame("key string", ["a"], [None])
    with reads_only_part_of(reopened_table):
        reopened_table.replace_keys(keys_df, frame(ROW_SCHEMA, ("a", "mar", None)))
        assert_same_rows(reopened_table.read_matching(keys_df), [("a", "mar", None)])
    assert_same_rows(
        namespace.read("things").drop("bucket_of_8"), [*rows[2:], ("a", "mar", None)]
    )


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    write_text_atomically(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        write_text_atomically(spark, f"{tmp_path}/1.json", "second")
    assert read_text(spark, f"{tmp_path}/1.json") == "first"


def test_existing_managed_table_is_not_overwritten(namespace, frame):
    frame("value int", [1]).write.saveAsTable(namespace.qualified("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        namespace.table("theirs").overwrite(frame("value int", [2]))
    assert_same_rows(namespace.read("theirs"), [(1,)])


def test_restore_registers_stored_tables(spark, months, namespace, frame):
    namespace.table("whole").overwrite(frame("value int", [1]))
    restored = Namespace(spark, f"{namespace.name}_again", namespace.location).restore()
    for table in ("things", "whole"):
        assert_same_rows(restored.read(table), namespace.read(table))


def test_restore_registers_views_and_upstream_namespaces(
    spark, tmp_path, namespace, frame
):
    upstream = Namespace.scratch(spark, "other")
    upstream.table("whole").overwrite(frame("value int", [1]))
    namespace.publish_view("top", "SELECT 0 AS value")
    namespace.publish_view(
        "middle",
        f"SELECT value + 1 AS value FROM {upstream.qualified('whole')}",
        reads=upstream,
    )
    namespace.publish_view(
        "top",
        f"SELECT value * 10 AS value FROM {namespace.qualified('middle')}",
        "it's tenfold",
    )
    # Dropping a schema also deletes its directory, so point it at an empty location first.
    spark.sql(f"ALTER SCHEMA {upstream.name} SET LOCATION '{tmp_path}/nowhere'")
    spark.sql(f"DROP SCHEMA {upstream.name} CASCADE")
    spark.sql(f"DROP VIEW {namespace.qualified('middle')}")

    restored = Namespace(spark, f"{namespace.name}_again", namespace.location).restore()
    assert_same_rows(restored.read("top"), [(20,)])
    assert (
        spark.catalog.getTable(restored.qualified("top")).description == "it's tenfold"
    )
