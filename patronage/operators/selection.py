"""Select the rows at given ranks without a global sort (based on Floyd and Rivest, CACM 1975).

A sample estimates the position of each target row and provides a pivot on either side of it. Counting the
rows between the pivots then gives its exact range and offset. Each iteration shrinks the ranges by a factor
of up to 100, until they are small enough to sort. The full table is only scanned; at most `max_sorted_rows`
rows are shuffled per target row. Sampling randomness affects performance, not the result.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.sql import quote_identifier, typed_literal

MAX_SORTED_ROWS = 100_000
MAX_PASSES = 40
RANGES_PER_SORT_ORDER = 2**24

# A row's sort value and tie-breaker, as strings so that they round-trip to Spark losslessly.
SortKey = tuple[str | None, str | None]
# A range ID and a row's offset within that range.
RangePosition = tuple[int, int]


@dataclass(frozen=True)
class SortOrder:
    """An ordering by `value`, with nulls lowest, then by the unique `tie_break` column, which is always ascending."""

    value: str
    tie_break: str
    descending: bool = False

    def keys_reached(self, df: DataFrame, keys: Sequence[SortKey]) -> Column:
        """Return the number of `keys` that sort at or before each row."""
        return F.expr(
            _sum_sql(
                [f"if({self._has_reached(df.schema, *key)}, 1, 0)" for key in keys]
            )
        )

    def _has_reached(
        self, schema: StructType, key_value: str | None, key_tie_break: str | None
    ) -> str:
        """Build a SQL predicate that is true for rows that sort at or after the given key.

        Uses scalar comparisons because comparing structs would generate too much code for the JVM to compile.
        """
        value = quote_identifier(self.value)
        bound = typed_literal(key_value, schema[self.value].dataType)
        greater, lesser = (bound, value) if self.descending else (value, bound)
        sorts_after = (
            f"{greater} > {lesser} OR ({greater} IS NOT NULL AND {lesser} IS NULL)"
        )
        if key_tie_break is None:
            return f"{sorts_after} OR {value} <=> {bound}"
        tie_break_condition = f"{quote_identifier(self.tie_break)} >= {typed_literal(key_tie_break, schema[self.tie_break].dataType)}"
        return f"{sorts_after} OR ({value} <=> {bound} AND {tie_break_condition})"


def find_keys_at_ranks(
    df: DataFrame,
    row_count: int,
    sort_orders: Sequence[SortOrder],
    ranks: Sequence[int],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> list[list[SortKey]]:
    """Return the sort keys at `ranks` for each sort order. Ranks must be zero-based, distinct and ascending."""
    pivots = [[] for _ in sort_orders]
    if not ranks:
        return pivots
    # Concatenate the sort orders into one rank space so that a single query covers all of them.
    global_ranks = [
        order_index * row_count + rank
        for order_index in range(len(sort_orders))
        for rank in ranks
    ]
    range_sizes = {
        order_index * RANGES_PER_SORT_ORDER: row_count
        for order_index in range(len(sort_orders))
    }
    ranges_df = _assign_ranges(df, sort_orders, pivots)
    for seed in range(MAX_PASSES):
        positions = _locate_ranks(global_ranks, range_sizes)
        max_range_size = max(range_sizes[range_id] for range_id, _ in positions)
        if max_range_size <= max_sorted_rows:
            return _fetch_keys_at_positions(ranges_df, sort_orders, positions)
        # This size balances the cost of sorting the sample against that of sorting the resulting ranges.
        sample_size = min(3 * max_range_size ** (2 / 3), max_sorted_rows)
        fraction = sample_size / max_range_size
        # Three standard deviations of a row's rank in the sample.
        margin = int(1.5 * sqrt(sample_size))
        pivot_positions = [
            (range_id, int(offset * fraction) + sign * margin)
            for range_id, offset in positions
            for sign in (-1, 1)
        ]
        new_pivots = _fetch_keys_at_positions(
            ranges_df.sample(fraction, seed), sort_orders, pivot_positions
        )
        pivots = [old + new for old, new in zip(pivots, new_pivots, strict=True)]
        ranges_df = _assign_ranges(df, sort_orders, pivots)
        range_sizes = dict(ranges_df.groupBy("stretch").count().collect())
    raise ValueError("The rows cannot be told apart. Is the tie-break unique?")


def _assign_ranges(
    df: DataFrame, sort_orders: Sequence[SortOrder], pivots: Sequence[Sequence[SortKey]]
) -> DataFrame:
    """Explode each row into one copy per sort order, with its range ID in the `stretch` column.

    Each copy populates only the value and tie-breaker columns of its own sort order.
    """
    range_ids, columns = [], []
    for order_index, order in enumerate(sort_orders):
        range_ids.append(
            order.keys_reached(df, pivots[order_index]).cast("long")
            + order_index * RANGES_PER_SORT_ORDER
        )
        matches_order = f"_stretch DIV {RANGES_PER_SORT_ORDER} = {order_index}"
        columns.append(
            f"if({matches_order}, {quote_identifier(order.value)}, NULL) AS value_{order_index}"
        )
        columns.append(
            f"if({matches_order}, {quote_identifier(order.tie_break)}, NULL) AS tie_{order_index}"
        )
    return df.withColumn("_stretch", F.explode(F.array(*range_ids))).selectExpr(
        "_stretch AS stretch", *columns
    )


def _locate_ranks(
    ranks: Sequence[int], range_sizes: Mapping[int, int]
) -> list[RangePosition]:
    range_ids = sorted(range_sizes)
    start_ranks = [0, *accumulate(range_sizes[range_id] for range_id in range_ids)]
    indexes = (bisect_right(start_ranks, rank) - 1 for rank in ranks)
    return [
        (range_ids[index], rank - start_ranks[index])
        for rank, index in zip(ranks, indexes, strict=True)
    ]


def _fetch_keys_at_positions(
    ranges_df: DataFrame,
    sort_orders: Sequence[SortOrder],
    positions: Sequence[RangePosition],
) -> list[list[SortKey]]:
    """Collect the sort keys at `positions`, sorting only the ranges involved. Out-of-bounds positions are ignored."""
    sort_columns = []
    for order_index, order in enumerate(sort_orders):
        sort_columns += [
            (
                F.desc(f"value_{order_index}")
                if order.descending
                else f"value_{order_index}"
            ),
            f"tie_{order_index}",
        ]
    selected_df = (
        ranges_df.filter(
            f"stretch IN ({', '.join(str(range_id) for range_id, _ in positions)})"
        )
        .withColumn(
            "offset",
            F.row_number().over(Window.partitionBy("stretch").orderBy(*sort_columns))
            - 1,
        )
        .filter(
            f"(stretch, offset) IN ({', '.join(f'({range_id}L, {offset})' for range_id, offset in positions)})"
        )
        .select(
            "stretch",
            "offset",
            *(F.col(name).cast("string") for name in ranges_df.columns[1:]),
        )
    )
    keys = [[] for _ in sort_orders]
    for row in sorted(selected_df.collect()):
        order_index = row.stretch // RANGES_PER_SORT_ORDER
        keys[order_index].append(
            (row[f"value_{order_index}"], row[f"tie_{order_index}"])
        )
    return keys


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so that the expression stays shallow even with many terms."""
    if len(terms) < 2:
        return terms[0] if terms else "0"
    return f"({_sum_sql(terms[::2])} + {_sum_sql(terms[1::2])})"
