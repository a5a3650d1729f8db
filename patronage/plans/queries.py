"""Queries that build models from the Parquet extract in `data_dir`, each in a new namespace, and return the output."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.frames import create_local_dataframe
from patronage.plans.build import REPORT_TABLE, BuildFailed, Checks, build_models
from patronage.plans.inventory import count_rows, data_dictionary, build_model_inventory
from patronage.plans.refresh import prepare_clean_sources
from patronage.sources.namespace import Namespace

log = logging.getLogger(__name__)


def source_scan(
    spark: SparkSession, data_dir: str, source: str = "orders"
) -> DataFrame:
    """Read a source from the catalog by its logical name."""
    return _attach_bronze_namespace(spark, data_dir).source(source)


def view_publish(
    spark: SparkSession, data_dir: str, view: str = "customer_orders"
) -> DataFrame:
    """Publish a view and its upstream views, then query it with Spark SQL."""
    target = Namespace.scratch(spark, "models")
    build_models(
        _attach_bronze_namespace(spark, data_dir),
        target,
        models=[view],
        checks=Checks.SKIP,
    )
    return spark.sql(f"SELECT * FROM {target.qualified(view)}")


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the type, row count and distinct key count of each published table or view."""
    target = Namespace.scratch(spark, "models")
    models = build_models(
        _attach_bronze_namespace(spark, data_dir), target, checks=Checks.SKIP
    ).having("built")
    return build_model_inventory(target, models)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run every check on them, and return the stored report."""
    target = Namespace.scratch(spark, "models")
    build_models(_attach_bronze_namespace(spark, data_dir), target)
    return target.read(REPORT_TABLE)


def gated_build(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return each model's status and row count for gated builds before (run 1) and after (run 2) quarantine."""
    bronze = _attach_bronze_namespace(spark, data_dir)
    clean = Namespace.scratch(spark, "clean")
    first_run_df = _run_gated_build(1, bronze, run_time)
    prepare_clean_sources(bronze, clean)
    return first_run_df.unionByName(_run_gated_build(2, clean, run_time))


def model_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return a data dictionary with each column's description, type, checks and null count."""
    target = Namespace.scratch(spark, "models")
    return data_dictionary(
        target,
        build_models(
            _attach_bronze_namespace(spark, data_dir), target, checks=Checks.SKIP
        ).having("built"),
    )


def _attach_bronze_namespace(spark: SparkSession, data_dir: str) -> Namespace:
    return Namespace.scratch(spark, "bronze").attach_extract(data_dir)


def _run_gated_build(run_no: int, source: Namespace, run_time: datetime) -> DataFrame:
    target = Namespace.scratch(source.spark, "models")
    try:
        result = build_models(source, target, run_time, checks=Checks.GATE)
    except BuildFailed as exc:
        log.error("Run %d: %s", run_no, exc)
        result = exc.result
    row_counts = count_rows(target, result.having("built", "failed")).withColumnRenamed(
        "table_name", "model"
    )
    statuses = create_local_dataframe(
        source.spark, result.statuses.items(), "model string, status string"
    )
    return statuses.join(row_counts, "model", "left").select(
        F.lit(run_no).alias("run_no"), "*"
    )
