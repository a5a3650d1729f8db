"""Test helpers for measuring shuffle volume."""

import random
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ROWS, FILLER_LENGTH = 200, 10_000
# Approximate bytes written by one shuffle of `ROWS` rows, each with a filler string.
SINGLE_PASS_BYTES = ROWS * FILLER_LENGTH


def filler(seed: int) -> str:
    """Return a long pseudorandom hex string that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(FILLER_LENGTH // 2).hex()


@contextmanager
def shuffles_less_than(spark: SparkSession, limit: float) -> Iterator[None]:
    """Disable automatic broadcast joins in the block and assert that it shuffles fewer than `limit` bytes."""
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    sizes_before = _get_shuffle_file_sizes(spark)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)
    shuffle_bytes = sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in sizes_before
    )
    assert shuffle_bytes < limit, f"{shuffle_bytes} bytes were shuffled"


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes
