"""Register Parquet directories as tables in the Spark catalog.

The tables are external, so replacing one never deletes data files.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from patronage.functions.sql import quote_identifier, quote_text


def publish_folder(
    spark: SparkSession, table_name: str, schema: StructType, location: str
) -> None:
    """Create or update an external table to point at `location`. The switch is atomic unless the schema changes."""
    if not _table_exists(spark, table_name):
        _create_external_table(spark, table_name, schema, location)
    elif spark.table(table_name).schema == schema:
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {quote_text(location)}")
    else:
        _swap_table(
            spark,
            _create_external_table(
                spark, _make_temp_table_name(table_name), schema, location
            ),
            table_name,
        )


def publish_partitions(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    root_path: str,
    partition_column: str,
    locations: Mapping[str, str],
) -> None:
    """Create or replace a partitioned external table, with one location per string value of `partition_column`."""
    schema = StructType([*schema, StructField(partition_column, StringType())])
    temp_table = _create_external_table(
        spark,
        _make_temp_table_name(table_name),
        schema,
        root_path,
        f"PARTITIONED BY ({partition_column})",
    )
    partition_specs = " ".join(
        f"PARTITION ({partition_column} = {quote_text(value)}) LOCATION {quote_text(location)}"
        for value, location in locations.items()
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {temp_table} ADD {partition_specs}")
    _swap_table(spark, temp_table, table_name)


def _table_exists(spark: SparkSession, table_name: str) -> bool:
    if not spark.catalog.tableExists(table_name):
        return False
    if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{table_name} is not an external table, so replacing it could delete its data."
        )
    return True


def _make_temp_table_name(table_name: str) -> str:
    return f"{table_name}_draft_{uuid4().hex[:8]}"


def _create_external_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    location: str,
    partition_clause: str = "",
) -> str:
    columns_ddl = ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {quote_text(location)}"
    )
    return table_name


def _swap_table(spark: SparkSession, temp_table: str, table_name: str) -> None:
    """Replace `table_name` with `temp_table`. The table is briefly missing, but never mixes old and new data."""
    if _table_exists(spark, table_name):
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(f"ALTER TABLE {temp_table} RENAME TO {table_name}")
