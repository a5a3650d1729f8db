"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from patronage.session import get_shuffle_partitions
from patronage.sources.files import absolute_path, create_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# IDs and hashes make up most of the stored bytes, and they compress poorly with the default Snappy codec.
PARQUET_CODEC = "zstd"

_run_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="patronage-")
    checkpoint_dir = absolute_path(spark, checkpoint_dir)
    if not (sc.getCheckpointDir() or "").startswith(checkpoint_dir):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which enables column pruning and gives the planner accurate size statistics.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = _new_temp_path(spark)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    aggregated_df: DataFrame, bucket_key: str, table_name: str
) -> DataFrame:
    """Materialize an aggregate as Parquet bucketed by its key, so later joins and aggregations on it avoid a shuffle.

    Each partition of an aggregate grouped by `bucket_key` becomes a single bucket file. Bucketed writes require a
    catalog table, so `table_name` must be unused and is registered for the duration of the write.
    """
    spark = aggregated_df.sparkSession
    writer = aggregated_df.write.bucketBy(get_shuffle_partitions(spark), bucket_key)
    writer.saveAsTable(
        table_name, "parquet", path=_new_temp_path(spark), compression=PARQUET_CODEC
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _new_temp_path(spark: SparkSession) -> str:
    run_key = get_checkpoint_dir(spark), spark.sparkContext.applicationId
    if run_key not in _run_folders:
        _run_folders[run_key] = create_temporary_folder(spark, *run_key)
    return f"{_run_folders[run_key]}/rows-{uuid4().hex}"
