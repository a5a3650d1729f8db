"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest. Each batch is repartitioned to match the buckets and
sort-merge joined against them, so the index is never shuffled, regardless of its size. Text is never shuffled either.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.sql import quote_text
from patronage.llm.corpus import WHITESPACE_CHARS, empty_if_null, row_key
from patronage.llm.salting import salted_left_join
from patronage.scratch import materialize_as_parquet
from patronage.session import get_shuffle_partitions
from patronage.sources.files import (
    absolute_path,
    write_text_atomically,
    list_names,
    read_text,
)

SETTINGS_FILE = "index.json"
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]+"


class DigestIndex:
    """Maps the SHA-256 digest of every ingested text to its canonical document. Supports one writer at a time.

    Texts are duplicates if they are identical after removing all matches of the `ignored` regex. Both `ignored` and
    `buckets` (by default the session's shuffle partition count) are fixed when the index is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        ignored: str = WHITESPACE_PATTERN,
    ):
        self.spark = spark
        folder = absolute_path(spark, folder)
        if not list_names(spark, folder, SETTINGS_FILE):
            settings = {
                "buckets": buckets or get_shuffle_partitions(spark),
                "ignored": ignored,
            }
            write_text_atomically(
                spark, f"{folder}/{SETTINGS_FILE}", json.dumps(settings)
            )
        settings = json.loads(read_text(spark, f"{folder}/{SETTINGS_FILE}"))
        self.buckets = settings["buckets"]
        self.ignored = settings["ignored"]
        self.table = (
            f"default.digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, batch string) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {quote_text(f"{folder}/digests")}"""
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text: `digest`, `keep_id` and the `batch` that first added it."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append the new digests in `docs` to the index and flag which rows to keep.

        Returns `doc_id`, `keep_id`, `group_size` (within this batch), `kept`, `digest` and `row_key` for each row.
        A text indexed by an earlier batch retains its canonical document. Otherwise the row with the most code points
        is kept, with ties broken by smallest id, nulls last. Null text is treated as empty, exactly one of several
        identical rows is kept, and empty input gives empty output. Re-adding a batch under the same name is idempotent:
        it returns the same decisions and appends only missing digests, so an interrupted run can safely be retried.
        """
        hashed_docs = materialize_as_parquet(self._digests(docs))
        sort_key = F.struct(
            -F.col("length"), F.isnull("doc_id"), "doc_id", "row_key", "row"
        )
        groups = hashed_docs.groupBy("digest").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        groups = materialize_as_parquet(
            groups.select("digest", "best.doc_id", "best.row", "group_size")
        )
        bucketed = groups.repartition(self.buckets, "digest")

        new_digests = bucketed.join(self.entries().hint("merge"), "digest", "left_anti")
        new_digests.select("digest", "doc_id", F.lit(batch)).write.insertInto(
            self.table
        )

        is_canonical = (F.col("batch") == batch) & F.col("keep_id").eqNullSafe(
            F.col("doc_id")
        )
        group_decisions = bucketed.join(self.entries().hint("merge"), "digest").select(
            "digest",
            "keep_id",
            "group_size",
            F.when(is_canonical, F.col("row")).alias("kept_row"),
        )
        is_kept = F.col("row").eqNullSafe(F.col("kept_row")).alias("kept")
        row_decisions = salted_left_join(hashed_docs, group_decisions, "digest")
        return row_decisions.select(
            "doc_id", "keep_id", "group_size", is_kept, "digest", "row_key"
        )

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Write and return a copy in a new folder with one file per bucket. Pass `buckets` to rebucket the index."""
        if list_names(self.spark, folder, "*"):
            raise FileExistsError(f"{folder} is not empty.")
        new_index = DigestIndex(
            self.spark, folder, buckets or self.buckets, self.ignored
        )
        self.entries().repartition(new_index.buckets, "digest").write.insertInto(
            new_index.table
        )
        return new_index

    def _digests(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.unhex(
                F.sha2(F.regexp_replace(empty_if_null("text"), self.ignored, ""), 256)
            ).alias("digest"),
            "doc_id",
            F.length(empty_if_null("text")).alias("length"),
            row_key().alias("row_key"),
            F.monotonically_increasing_id().alias("row"),
        )
