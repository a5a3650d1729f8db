"""Bucketed static lookup tables that avoid repeating scans, joins and aggregations in every micro-batch."""

import hashlib
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.files import uri_to_glob
from patronage.sources.tables import PartitionedTable, Partitioning

SOURCE_BYTES_PER_BUCKET = 128 << 20
MIN_BUCKETS = 8


class BucketedLookup:
    """Materializes `rows` into hash buckets of `key` on first use, so a micro-batch reads only the buckets it needs.

    The table is reused across restarts. If the query or source files of `rows` have changed, it is rebuilt with a
    bucket count based on the source size. Inputs that are not entirely file-based are rebuilt on every start.
    """

    def __init__(self, rows: DataFrame, key: str, path: str):
        self.rows = rows.filter(F.isnotnull(key))
        self.key = key
        self.path = path

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the lookup rows whose key appears in `batch_df`, which is read twice. Null keys never match."""
        return self.table.read_matching(batch_df.select(self.key))

    @cached_property
    def table(self) -> PartitionedTable:
        """The materialized lookup table. Its partition values include the source fingerprint to detect stale data."""
        spark = self.rows.sparkSession
        fingerprint, source_bytes = _get_fingerprint_and_size(self.rows)
        num_buckets = max(source_bytes // SOURCE_BYTES_PER_BUCKET, MIN_BUCKETS)
        prefix = f"{fingerprint}-{num_buckets}-"
        bucket_expr = f"concat('{prefix}', pmod(xxhash64({self.key}), {num_buckets}))"
        table = PartitionedTable(spark, self.path, Partitioning("bucket", bucket_expr))
        if not any(label.startswith(prefix) for label in table.labels()):
            table.overwrite(self.rows)
        return table


def _get_fingerprint_and_size(df: DataFrame) -> tuple[str, int]:
    """Return a fingerprint that changes whenever the data may have, and the input size in bytes. Uses metadata only."""
    plan = df._jdf.queryExecution().analyzed().canonicalized()
    paths = df.inputFiles()
    if not paths:
        return uuid4().hex, 0
    files_df = df.sparkSession.read.format("binaryFile").load(
        [uri_to_glob(path) for path in paths]
    )
    metadata_hash, total_bytes = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.sum("length")
    ).first()
    plan_signature = plan.toString() if _reads_only_files(plan) else uuid4().hex
    return (
        hashlib.sha256(
            f"{metadata_hash} {df.schema} {plan_signature}".encode()
        ).hexdigest()[:32],
        total_bytes or 0,
    )


def _reads_only_files(plan) -> bool:
    leaves = plan.collectLeaves()
    return all(
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        for leaf in map(leaves.apply, range(leaves.size()))
    )
