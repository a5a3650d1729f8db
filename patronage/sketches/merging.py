"""Two-stage sketch merging. A large scan produces one sketch per task, too many to merge in a single stage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TASKS_PER_GROUP = 1000


def merge_group() -> Column:
    """Return the first-stage grouping key used to merge sketches from adjacent partitions."""
    return F.floor(F.spark_partition_id() / TASKS_PER_GROUP).alias("merge_group")
