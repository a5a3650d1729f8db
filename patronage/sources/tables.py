"""Versioned, crash-safe Parquet tables that a job can read and overwrite in the same run.

Plain Parquet has no `MERGE`, and an overwrite deletes the old data before the new data is written. Each
write therefore goes to a new directory and commits by writing a numbered manifest of the active
directories. A failed run leaves the previous version intact. Nothing is ever deleted; `unused_folders`
lists what a retention job can remove. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.frames import create_local_dataframe
from patronage.operators.joins import null_safe_join
from patronage.operators.sieve import sieve
from patronage.scratch import PARQUET_CODEC
from patronage.sources import catalog, files

UNPARTITIONED_LABEL = "all"
# Key-level updates add files to the affected partitions, so every Nth version also compacts those partitions.
VERSIONS_PER_COMPACTION = 8


@dataclass(frozen=True)
class Version:
    """The manifest of a table snapshot. `batch_id` is the last micro-batch that the snapshot includes."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    batch_id: int = -1


class Table:
    """A table that is fully overwritten on each write. If `name` is set, each version is published to the catalog."""

    partition_column: str | None = None

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = files.absolute_path(spark, path)
        self.name = name

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._current()
        return self._scan(self._schema(version), version.folders.values())

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema, and return the new snapshot."""
        self._commit(
            replace(
                self._current(), schema=df.schema.jsonValue(), folders=self._write(df)
            )
        )
        return self.read()

    def publish(self) -> None:
        """Register the current version in the catalog if the table has a name."""
        if self.name:
            self._publish(self._current())

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or uncommitted writes. Delete them only while no job uses the table."""
        active_dirs = set(self._current().folders.values())
        active_parent_dirs = {
            folder.partition("/")[0] for folder in active_dirs if "/" in folder
        }
        data_dirs = []
        for write_dir in files.list_names(self.spark, self.path, "rows-*"):
            data_dirs += (
                self._partition_folders(write_dir).values()
                if write_dir in active_parent_dirs
                else [write_dir]
            )
        return [
            f"{self.path}/{folder}" for folder in data_dirs if folder not in active_dirs
        ]

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = files.list_names(self.spark, f"{self.path}/{write_dir}", "*=*")
        return {name.partition("=")[2]: f"{write_dir}/{name}" for name in names}

    def _current(self) -> Version:
        for name in files.list_names(
            self.spark, f"{self.path}/_versions", "*.json", last=1
        ):
            return Version(
                **json.loads(
                    files.read_text(self.spark, f"{self.path}/_versions/{name}")
                )
            )
        return Version()

    def _schema(self, version: Version) -> StructType:
        if not version.number:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return StructType.fromJson(version.schema).toNullable()

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths = [files.escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = f"rows-{uuid4().hex}"
        df.write.parquet(f"{self.path}/{write_dir}", compression=PARQUET_CODEC)
        return {UNPARTITIONED_LABEL: write_dir}

    def _commit(self, pending: Version) -> None:
        """Commit `pending` as the next version after the one it was derived from."""
        version = replace(
            pending, number=pending.number + 1, partition_column=self.partition_column
        )
        path = f"{self.path}/_versions/{version.number:012}.json"
        files.write_text_atomically(self.spark, path, json.dumps(asdict(version)))
        if self.name:
            self._publish(version)

    def _publish(self, version: Version) -> None:
        schema = self._schema(version)
        locations = {
            label: f"{self.path}/{folder}" for label, folder in version.folders.items()
        }
        if version.partition_column:
            catalog.publish_partitions(
                self.spark,
                self.name,
                schema,
                self.path,
                version.partition_column,
                locations,
            )
        else:
            catalog.publish_folder(
                self.spark, self.name, schema, locations[UNPARTITIONED_LABEL]
            )


@dataclass(frozen=True)
class Partitioning:
    """A Hive-style partition spec. `label` is SQL for the partition value: a plain, non-null string such as a month.

    Rebalancing coalesces small partitions into few files and splits large ones across tasks. It requires a
    shuffle, which is unnecessary when writing only one or two partitions.
    """

    column: str
    label: str
    rebalance: bool = True


class PartitionedTable(Table):
    """A table whose writes atomically replace only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning,
        name: str | None = None,
    ):
        super().__init__(spark, path, name)
        self.partitioning = partitioning
        self.partition_column = partitioning.column

    def labels(self) -> list[str]:
        """Return the sorted partition values of all non-empty partitions."""
        return sorted(self._current().folders)

    def labels_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in `df`."""
        return {
            row[0]
            for row in df.selectExpr(self.partitioning.label).distinct().collect()
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this or a later `batch_id` has been committed."""
        return self._current().batch_id >= batch_id

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing or opening any other data files."""
        version = self._current()
        folders = [
            folder for label, folder in version.folders.items() if label in partitions
        ]
        return self._scan(self._schema(version), folders)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match `keys_df`, whose columns must determine the partition value."""
        _, candidates = sieve(
            self.read_partitions(self.labels_of(keys_df)), keys_df, keys_df.columns
        )
        return null_safe_join(
            candidates, keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition value if the partition spec enables rebalancing."""
        if not self.partitioning.rebalance:
            return df
        column = self.partition_column
        return (
            df.withColumn(column, F.expr(self.partitioning.label))
            .hint("rebalance", column)
            .drop(column)
        )

    def overwrite_arranged(self, df: DataFrame) -> DataFrame:
        """Overwrite without a shuffle. `df` should come from `arranged` or an identically partitioned table."""
        self._commit(
            replace(
                self._current(),
                schema=df.schema.jsonValue(),
                folders=self._write_arranged(df),
            )
        )
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch_id: int = -1
    ) -> None:
        """Overwrite the given partitions with `df`, dropping any that end up empty."""
        self._replace_arranged(self.arranged(df), partitions, batch_id)

    def _replace_arranged(
        self, df: DataFrame, partitions: Collection[str], batch_id: int = -1
    ) -> None:
        version = self._current()
        new_dirs = self._write_arranged(df)
        if unexpected_partitions := new_dirs.keys() - set(partitions):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        unchanged_dirs = {
            label: folder
            for label, folder in version.folders.items()
            if label not in partitions
        }
        schema = (
            _merge_schemas(self._schema(version), df.schema)
            if unchanged_dirs
            else df.schema
        )
        batch_id = max(batch_id, version.batch_id)
        self._commit(
            replace(
                version,
                schema=schema.jsonValue(),
                folders=unchanged_dirs | new_dirs,
                batch_id=batch_id,
            )
        )

    def replace_keys(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete rows matching `keys_df` and insert `df`, within `partitions` (by default, those of the keys).

        Existing rows that the prefilter rules out are already grouped by partition and are copied without a shuffle.
        """
        partitions = self.labels_of(keys_df) if partitions is None else partitions
        if not self.exists():
            self.replace_partitions(df, partitions)
        elif partitions:
            unaffected, candidates = sieve(
                self.read_partitions(partitions), keys_df, keys_df.columns
            )
            merged = null_safe_join(
                candidates, keys_df.distinct(), keys_df.columns, "left_anti"
            ).unionByName(df)
            if self._current().number % VERSIONS_PER_COMPACTION:
                self._replace_arranged(
                    unaffected.unionByName(self.arranged(merged)), partitions
                )
            else:
                self.replace_partitions(unaffected.unionByName(merged), partitions)
        else:
            self.publish()

    def merge(
        self, batch_df: DataFrame, keys: Sequence[str], keys_move: bool = False
    ) -> set[str]:
        """Upsert a batch, reading and rewriting only the affected partitions, and return their partition values.

        Set `keys_move` if an update can move a row to another partition; this scans the keys of the entire table.
        The batch is evaluated several times, so materialize it first if it is expensive to compute.
        """
        affected_partitions = self.labels_of(batch_df)
        if keys_move and self.exists():
            # Joining on hashes is safe: a collision only causes an unnecessary partition rewrite.
            key_hash = F.xxhash64(*keys).alias("_key_hash")
            hashes = batch_df.select(key_hash).distinct()
            _, candidates = sieve(self.read(), batch_df, keys)
            affected_partitions |= self.labels_of(
                candidates.select("*", key_hash).join(hashes, "_key_hash", "left_semi")
            )
        self.replace_keys(batch_df.select(*keys), batch_df, affected_partitions)
        return affected_partitions

    def _write(self, df: DataFrame) -> dict[str, str]:
        return self._write_arranged(self.arranged(df))

    def _write_arranged(self, df: DataFrame) -> dict[str, str]:
        write_dir = f"rows-{uuid4().hex}"
        column = self.partition_column
        df = df.withColumn(column, F.expr(self.partitioning.label))
        df.write.partitionBy(column).parquet(
            f"{self.path}/{write_dir}", compression=PARQUET_CODEC
        )
        return self._partition_folders(write_dir)


class BucketedTable(PartitionedTable):
    """A table hash-partitioned on one column, for updates by a key that has no natural partitioning.

    The bucket count defaults to the cluster's default parallelism and is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        name: str | None = None,
        buckets: int | None = None,
    ):
        existing_column = Table(spark, path)._current().partition_column
        column = (
            existing_column
            or f"bucket_of_{buckets or spark.sparkContext.defaultParallelism}"
        )
        bucket_expr = (
            f"string(pmod(xxhash64({key}), {column.removeprefix('bucket_of_')}))"
        )
        super().__init__(spark, path, Partitioning(column, bucket_expr), name)


class BatchTable(PartitionedTable):
    """A table appended to by batch ID. Replaying the latest batch overwrites it, so retries are idempotent.

    Earlier batches are compacted every `batches_per_folder` batches to limit the number of small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        batches_per_folder: int = 200,
    ):
        super().__init__(
            spark,
            path,
            Partitioning("batch_folder", "CAST(batch_id AS STRING)", rebalance=False),
            name,
        )
        self.batches_per_folder = batches_per_folder

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append `df` with a `batch_id` column and return the written rows. New columns are merged into the schema."""
        uncompacted = [
            label
            for label in self.labels()
            if label.isdigit() and int(label) < batch_id
        ]
        if len(uncompacted) >= self.batches_per_folder:
            label = f"before-{batch_id}"
            compaction_table = PartitionedTable(
                self.spark,
                self.path,
                Partitioning("batch_folder", f"'{label}'"),
                self.name,
            )
            compaction_table.replace_partitions(
                self.read_partitions(uncompacted), [*uncompacted, label]
            )
        self.replace_partitions(
            df.withColumn("batch_id", F.lit(batch_id).cast("long")), [str(batch_id)]
        )
        return self.read_partitions([str(batch_id)])


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Add new columns to the existing schema. Reject type changes, since unaffected partitions are not rewritten."""
    for column in incoming:
        if (
            column.name in existing.names
            and column.dataType != existing[column.name].dataType
        ):
            raise ValueError(f"Only an overwrite can change the type of {column.name}.")
    return StructType(
        existing.fields
        + [column for column in incoming if column.name not in existing.names]
    )
