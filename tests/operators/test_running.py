import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators.running import with_running_aggregates
from patronage.operators.skew import find_hot_keys, is_hot_key
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share one key, a quarter have a null key, and `mark` is null across entire partitions."""
    return spark.range(2000).selectExpr(
        "hash(id) AS time",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 101) END AS key",
        "CAST(nullif(id % 7, 3) / 4 AS DECIMAL(10, 2)) AS amount",
        "if(id % 499 = 0, id, NULL) AS mark",
    )


@pytest.mark.parametrize(
    ("keys", "min_hot_rows"),
    [(["key"], 100), (["key"], 10**6), ([], None)],
    ids=["hot keys", "no hot key", "no key"],
)
def test_running_aggregates_match_standard_window(rows, keys, min_hot_rows):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "*",
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)).alias("total"),
        F.last("mark", ignorenulls=True).over(preceding_window).alias("previous"),
    )
    hot_keys = find_hot_keys(rows, keys, min_hot_rows) if keys else None
    sum_columns = {"total": rows.amount}
    last_columns = {"previous": rows.mark}
    actual_df = with_running_aggregates(
        rows, keys, [F.desc("time")], sums=sum_columns, lasts=last_columns, hot=hot_keys
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_hot_keys_include_null(rows):
    hot_df = rows.filter(is_hot_key(["key"], find_hot_keys(rows, ["key"], min_rows=1)))
    assert {row.key for row in hot_df.collect()} == {"hot", None}


def test_hot_keys_are_filtered_out_before_standard_window(rows):
    result_df = with_running_aggregates(
        rows,
        ["key"],
        ["time"],
        sums={"total": rows.amount},
        hot=find_hot_keys(rows, ["key"], 100),
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("NOT xxhash64") < plan.index("Range")


def test_row_numbers_are_consecutive_across_partitions(rows):
    expected_df = rows.withColumn(
        "number", F.row_number().over(Window.orderBy("time")) - 1
    )
    assert_same_rows(
        with_running_aggregates(rows, [], ["time"], sums={"number": F.lit(1)}),
        expected_df,
    )


def test_empty_input(rows):
    assert with_running_aggregates(
        rows.limit(0), [], ["time"], sums={"total": rows.amount}
    ).isEmpty()
    assert find_hot_keys(rows.limit(0), ["key"]) == []
