"""SCD Type 2 history tables, primarily for customer locations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CITY, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.models.orders import filter_dated_orders
from patronage.operators.history import join_as_of, update_scd2_snapshot
from patronage.sources.tables import PartitionedTable, Partitioning

OPEN_PARTITION = "open"
CLOSE_DATE_PARTITIONING = Partitioning(
    "closed_on",
    f"coalesce(string(date(valid_to)), '{OPEN_PARTITION}')",
    rebalance=False,
)


def update_scd2_history(
    snapshot: DataFrame,
    table: PartitionedTable,
    key: str,
    tracked_columns: Sequence[str],
    run_time: datetime,
) -> None:
    """Close changed versions and insert new ones in one commit, reading only the open and run-date partitions."""
    partitions = [OPEN_PARTITION, run_time.date().isoformat()]
    recent_history = table.read_partitions(partitions) if table.exists() else None
    table.replace_partitions(
        update_scd2_snapshot(recent_history, snapshot, key, tracked_columns, run_time),
        partitions,
    )


def advance_location_history(
    locations: DataFrame, table: PartitionedTable, run_time: datetime
) -> None:
    """Add a new version when a customer's city or state changes. A zip prefix change alone does not create one."""
    update_scd2_history(locations, table, CUSTOMER_UNIQUE_ID, [CITY, STATE], run_time)


def join_location_as_of_purchase(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to the customer's location as of purchase time, flagging city or state mismatches."""
    version = F.col("version")
    is_same_location = F.col(CITY).eqNullSafe(version[CITY]) & F.col(STATE).eqNullSafe(
        version[STATE]
    )
    versions = history.select(CUSTOMER_UNIQUE_ID, CITY, STATE, "valid_from", "valid_to")
    purchases = filter_dated_orders(orders).select(
        "order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT, CITY, STATE
    )
    return join_as_of(purchases, versions, CUSTOMER_UNIQUE_ID, PURCHASED_AT).select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        version["valid_from"].alias("valid_from"),
        version[CITY].alias("known_city"),
        version[STATE].alias("known_state"),
        F.when(version.isNotNull(), ~is_same_location).alias("has_moved"),
    )
