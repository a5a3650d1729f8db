"""Customer clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.operators.frames import create_local_dataframe
from patronage.scratch import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def cluster_customers(
    metrics: DataFrame, output_dir: str, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster identified customers with k-means. If there are any, save `model` and its scaled `centres`.

    Features are log-transformed and standardised so that a few high spenders do not dominate the clusters.
    """
    customers = materialize(
        metrics.select(CUSTOMER_UNIQUE_ID, *RFM_COLUMNS).dropna(
            subset=[CUSTOMER_UNIQUE_ID, "recency_days"]
        )
    )
    log_features_sql = ", ".join(
        f"log1p(greatest({column}, 0)) AS log_{column}" for column in RFM_COLUMNS
    )
    has_distinct_points = customers.selectExpr(
        f"min(struct({log_features_sql})) < max(struct({log_features_sql}))"
    ).first()[0]
    if has_distinct_points is None:
        return customers.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_id"
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{column}" for column in RFM_COLUMNS],
            outputCol="logarithms",
        ),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # Spark's k-means fails with fewer than two distinct points. A single point scales to the origin.
        (
            kmeans
            if has_distinct_points
            else SQLTransformer(statement="SELECT *, 0 AS cluster_id FROM __THIS__")
        ),
    ]
    model = Pipeline(stages=stages).fit(customers)
    model.save(f"{output_dir}/model")
    centroids = (
        model.stages[-1].clusterCenters()
        if has_distinct_points
        else [[0.0] * len(RFM_COLUMNS)]
    )
    centroids = create_local_dataframe(
        customers.sparkSession,
        enumerate(centroids),
        "cluster_id int, centre array<double>",
    )
    centroids.coalesce(1).write.parquet(f"{output_dir}/centres")
    return model.transform(customers).select(
        CUSTOMER_UNIQUE_ID, *RFM_COLUMNS, "cluster_id"
    )
