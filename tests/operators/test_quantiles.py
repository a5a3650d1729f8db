import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators.quantiles import Measure, with_quantile_scores
from tests.comparing import assert_same_rows
from tests.extracts import EDGE_CASE_STRINGS

HIGH_AND_LOW_MEASURES = {
    "high": Measure("value"),
    "low": Measure("value", higher_is_better=False),
}


def with_ntiles(df, buckets=5):
    return df.withColumns(
        {
            "high": F.ntile(buckets).over(
                Window.orderBy(F.asc_nulls_first("value"), "id")
            ),
            "low": F.ntile(buckets).over(
                Window.orderBy(F.desc_nulls_last("value"), "id")
            ),
        }
    )


@pytest.mark.parametrize(
    "scores", [[], [1], [1, 2, 3], [1, 2, 3, 4, 5], [1, 1, 2, 2, 3, 4, 5]], ids=len
)
def test_larger_buckets_come_first(spark, scores):
    df = spark.range(len(scores)).withColumn("value", F.col("id"))
    assert [
        row.high
        for row in sorted(
            with_quantile_scores(df, HIGH_AND_LOW_MEASURES, "id").collect()
        )
    ] == scores


@pytest.mark.parametrize(
    "value",
    [
        "if(id % 3 = 0, 1, nullif(hash(id) % 50, 7))",
        "CAST(hash(id) / 100 AS DECIMAL(30, 2))",
        "element_at(array(double('nan'), double('-inf'), 0.1D, NULL, hash(id) / 7), int(id % 5) + 1)",
        "timestampadd(MINUTE, hash(id) % 90, TIMESTAMP_NTZ '2024-03-10 02:30:00.000001')",
    ],
    ids=["hot value", "decimal", "double", "time"],
)
def test_sample_based_boundary_search_matches_ntile(spark, value):
    df = spark.range(3001).withColumn("value", F.expr(value))
    assert_same_rows(
        with_quantile_scores(df, HIGH_AND_LOW_MEASURES, "id", max_sorted_rows=300),
        with_ntiles(df),
    )


def test_many_buckets(spark):
    df = spark.range(1234).withColumn("value", F.hash("id") % 10)
    scored_df = with_quantile_scores(
        df, HIGH_AND_LOW_MEASURES, "id", buckets=40, max_sorted_rows=500
    )
    assert_same_rows(scored_df, with_ntiles(df, 40))


def test_tiebreaker_supports_edge_case_strings(frame):
    df = frame(
        "id string, value int", *((text, 1) for text in (None, *EDGE_CASE_STRINGS))
    )
    assert_same_rows(
        with_quantile_scores(df, HIGH_AND_LOW_MEASURES, "id", buckets=20),
        with_ntiles(df, 20),
    )


def test_rows_not_matching_filter_are_excluded_from_scoring(spark):
    df = spark.range(10).withColumn("value", F.col("id"))
    scored_df = with_quantile_scores(
        df, HIGH_AND_LOW_MEASURES, "id", where=F.col("id") >= 5
    )
    assert [row.high for row in sorted(scored_df.collect())] == [None] * 5 + [
        1,
        2,
        3,
        4,
        5,
    ]


def test_rejects_zero_buckets(spark):
    with pytest.raises(ValueError, match="bucket"):
        with_quantile_scores(spark.range(1), {"score": Measure("id")}, "id", buckets=0)
