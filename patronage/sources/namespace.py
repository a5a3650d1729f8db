"""A namespace: a catalog schema and the storage location of its tables."""

import json
import re
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from patronage.scratch import new_scratch_path
from patronage.sources import catalog, files
from patronage.sources.extract import extract_path
from patronage.sources.schemas import EXTRACT_SCHEMAS, LOOKUP_SOURCE, MODEL_SOURCES
from patronage.sources.tables import (
    BatchTable,
    BucketedTable,
    PartitionedTable,
    Partitioning,
    Table,
)

# Captures the namespace and name of each table referenced in a view's query.
_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )([\w.]+)\.(\w+)")
_definitions_lock = Lock()


def source_table_name(source: str) -> str:
    """Return the table name for a source, such as `bronze_orders` for `orders`."""
    return source if source == LOOKUP_SOURCE else f"bronze_{source}"


class Namespace:
    """A catalog schema, identified by `name` or `catalog.name` and created if it does not exist.

    `location` defaults to the schema location registered in the catalog.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location = location and files.absolute_path(spark, location)
        location_clause = f"LOCATION {catalog.quote_text(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {location_clause}")
        self.location = location or spark.catalog.getDatabase(name).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Namespace":
        """Create an empty namespace in the cluster's shared scratch directory."""
        return cls(
            spark, f"{prefix}_{uuid4().hex[:12]}", new_scratch_path(spark, prefix)
        )

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be the name of a table.")
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualified(name))

    def has(self, name: str) -> bool:
        """Return whether a table or view is registered in the catalog under this namespace."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def source(self, source: str) -> DataFrame:
        """Read a source by its logical name, such as `orders`."""
        return self.read(source_table_name(source))

    def table(self, name: str) -> Table:
        """Return a table that is fully overwritten on each write."""
        return Table(self.spark, f"{self.location}/{name}", self.qualified(name))

    def partitioned_table(
        self, name: str, partitioning: Partitioning
    ) -> PartitionedTable:
        """Return a table that supports partition-level overwrites."""
        return PartitionedTable(
            self.spark, f"{self.location}/{name}", partitioning, self.qualified(name)
        )

    def bucketed_table(
        self, name: str, key: str, buckets: int | None = None
    ) -> BucketedTable:
        """Return a table that is hash-partitioned on `key` for key-level updates."""
        return BucketedTable(
            self.spark, f"{self.location}/{name}", key, self.qualified(name), buckets
        )

    def batch_table(self, name: str) -> BatchTable:
        """Return a table for appending streaming micro-batches."""
        return BatchTable(self.spark, f"{self.location}/{name}", self.qualified(name))

    def publish_view(
        self, name: str, query: str, comment: str = "", reads: "Namespace | None" = None
    ) -> None:
        """Register a view in the catalog and save its definition alongside the tables. No rows are materialized.

        `reads` is the other namespace that the query references, if any.
        """
        self._create_view(name, query, comment)
        dependencies = (
            {reads.name: reads.location} if reads and reads.name != self.name else {}
        )
        self._define(
            "views",
            {
                name: {
                    "query": query,
                    "comment": comment,
                    "namespace": self.name,
                    "others": dependencies,
                }
            },
        )

    def stored_tables(self) -> list[Table]:
        """List all tables stored at this location, whether or not they are registered in the catalog."""
        table_names = filter(
            str.isidentifier, files.list_names(self.spark, self.location, "*")
        )
        return [table for table in map(self.table, table_names) if table.exists()]

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or uncommitted writes, including those of jobs' internal tables."""
        tables = self.stored_tables()
        for job_dir in files.list_names(self.spark, self.location, "_*"):
            table_names = filter(
                str.isidentifier,
                files.list_names(self.spark, f"{self.location}/{job_dir}", "*"),
            )
            tables += (
                Table(self.spark, f"{self.location}/{job_dir}/{name}")
                for name in table_names
            )
        return [folder for table in tables for folder in table.unused_folders()]

    def restore(self) -> "Namespace":
        """Re-register the stored tables and views in the catalog under this namespace's current name.

        No files are written. Other namespaces that the views depend on are also restored.
        """
        for table in self.stored_tables():
            if not self.spark.catalog.tableExists(table.name):
                table.publish()
        _, definitions = self._definitions()
        for source, path in definitions["extract"].items():
            if not self.has(source_table_name(source)):
                self._attach(source, path)
        missing_views = {
            name: view
            for name, view in definitions["views"].items()
            if not self.has(name)
        }
        for dependency, location in {
            pair for view in missing_views.values() for pair in view["others"].items()
        }:
            if not self.spark.catalog.databaseExists(dependency):
                Namespace(self.spark, dependency, location).restore()

        def restore_view(name: str) -> None:
            view = missing_views.pop(name)

            def resolve_reference(match: re.Match) -> str:
                if match[1] != view["namespace"]:
                    return match[0]
                if match[2] in missing_views:
                    restore_view(match[2])
                return self.qualified(match[2])

            self._create_view(
                name,
                _TABLE_REFERENCE_PATTERN.sub(resolve_reference, view["query"]),
                view["comment"],
            )

        while missing_views:
            restore_view(next(iter(missing_views)))
        return self

    def attach_extract(self, extract_dir: str) -> "Namespace":
        """Register a Parquet extract as this namespace's source tables without copying the data."""
        paths = {
            source: files.absolute_path(self.spark, extract_path(extract_dir, source))
            for source in MODEL_SOURCES
        }
        for source, path in paths.items():
            self._attach(source, path)
        self._define("extract", paths)
        return self

    def _attach(self, source: str, path: str) -> None:
        catalog.publish_folder(
            self.spark,
            self.qualified(source_table_name(source)),
            EXTRACT_SCHEMAS[source],
            path,
        )

    def _create_view(self, name: str, query: str, comment: str) -> None:
        comment = catalog.quote_text(comment)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {comment} AS {query}"
        )

    def _definitions(self) -> tuple[int, dict[str, dict]]:
        """Return the version number and contents of the latest file of extract and view definitions."""
        definitions_dir = f"{self.location}/_definitions"
        for name in files.list_names(self.spark, definitions_dir, "*.json", last=1):
            return int(name.removesuffix(".json")), json.loads(
                files.read_text(self.spark, f"{definitions_dir}/{name}")
            )
        return 0, {"extract": {}, "views": {}}

    def _define(self, section: str, entries: dict) -> None:
        with _definitions_lock:
            version, current = self._definitions()
            if (updated := current | {section: current[section] | entries}) != current:
                files.write_text_atomically(
                    self.spark,
                    f"{self.location}/_definitions/{version + 1:012}.json",
                    json.dumps(updated),
                )
