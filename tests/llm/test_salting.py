from itertools import accumulate

from pyspark.sql import functions as F

from patronage.llm.salting import salted_left_join, shuffled_prefix_sums


def session_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def max_partition_rows(df):
    return (
        df.groupBy(F.spark_partition_id().alias("task"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    session = session_without_aqe(spark)
    df = session.range(4000).withColumn(
        "key", F.when(F.col("id") < 3990, 0).when(F.col("id") < 3995, 7)
    )
    joined = salted_left_join(
        df, session.range(2).selectExpr("int(id) AS key", "id + 10 AS value"), "key"
    )
    assert dict(joined.groupBy("value").count().collect()) == {10: 3990, None: 10}
    assert max_partition_rows(joined) < 2000


def test_prefix_sums_are_contiguous_per_group_and_avoid_partition_skew(spark):
    df = (
        session_without_aqe(spark)
        .range(3000)
        .selectExpr("id", "if(id % 10 = 0, 'rare', NULL) AS team", "id % 7 + 1 AS size")
    )
    prefix_sums = shuffled_prefix_sums(df, "team", "size", ["id"])
    for team in ("rare", None):
        ordered = (
            prefix_sums.filter(F.col("team").eqNullSafe(team))
            .orderBy("before")
            .collect()
        )
        assert [row.before for row in ordered] == [
            0,
            *accumulate(row.size for row in ordered[:-1]),
        ]
    assert max_partition_rows(prefix_sums) < 1000
