from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.learning import recommendations


def test_global_pool_candidates_are_distributed_across_partitions(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    history = no_broadcast_session.range(3000).selectExpr(
        f"string(id) {CUSTOMER_UNIQUE_ID}", "string(id % 20) product_id", "'mugs' shelf"
    )
    global_pool = recommendations._build_candidate_pools(history).filter(
        F.col("shelf") == recommendations.GLOBAL_POOL
    )
    candidates = recommendations._generate_block_candidates(history, global_pool, 10)
    partition_sizes = [
        row["count"]
        for row in candidates.select(F.spark_partition_id())
        .toDF("n")
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 2000
