"""Results must not change when shuffle output and cached blocks are lost during a job."""

from concurrent.futures import ThreadPoolExecutor, wait

from patronage.mining import duckdb_sql as mining_sql
from patronage.mining import queries as mining
from patronage.models import duckdb_sql as models_sql
from patronage.models import queries as models
from patronage.quality import duckdb_sql as quality_sql
from patronage.quality import queries as quality
from patronage.reports import duckdb_sql as reports_sql
from patronage.reports import queries as reports
from tests.comparing import assert_matches_sql, parametrize_queries


def simulate_executor_loss(spark):
    """Discard the executor's shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        spark_env.blockManager().master().removeRdd(rdd.id(), True)


# These jobs use row numbering, sampling or range partitioning, which can be nondeterministic across task retries.
@parametrize_queries(
    {
        models.customer_rfm: models_sql.CUSTOMER_RFM,
        quality.review_quarantine: quality_sql.DROPPED_REVIEWS,
        reports.revenue_concentration: reports_sql.REVENUE_CONCENTRATION,
        mining.product_copurchase_rank: mining_sql.COPURCHASE_RANK,
    }
)
def test_query_recovers_from_repeated_executor_loss(spark, sample, query, sql):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: assert_matches_sql(query(spark, sample), sample, sql)
        )
        interval_seconds = 0.3
        while wait([future], interval_seconds).not_done:
            simulate_executor_loss(spark)
            interval_seconds *= 1.3
    future.result()
