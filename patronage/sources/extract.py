"""Parquet extract I/O. An extract is a directory with one `<table>.parquet` file or subdirectory per source."""

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.schemas import EXTRACT_SCHEMAS, RAW_SCHEMAS


def extract_table_name(source: str) -> str:
    """Return a source's table name in an extract, such as `raw_orders` for `orders`."""
    return f"raw_{source}" if source in RAW_SCHEMAS else source


def extract_path(folder: str, source: str) -> str:
    """Return the path of a source within an extract."""
    return f"{folder}/{extract_table_name(source)}.parquet"


def read_extract(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read one source with an explicit schema, so no file is opened before the query runs."""
    return spark.read.schema(EXTRACT_SCHEMAS[source]).parquet(
        extract_path(folder, source)
    )


def export(df: DataFrame, folder: str) -> DataFrame:
    """Write plain Parquet for downstream tools and return a DataFrame over the written files.

    Fails if `folder` already exists, so an unconsumed export is never overwritten.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
