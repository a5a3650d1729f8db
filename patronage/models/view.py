"""Define a model once and use it as both a DataFrame transformation and a catalog view."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class View:
    """The clauses of a `SELECT` statement, stored as SQL expressions.

    The catalog can only store a view as SQL text, while jobs need to apply the same logic to any
    DataFrame, such as a streaming micro-batch. If set, the `group_by` column precedes `columns` in the output.
    """

    description: str
    columns: Sequence[str]
    join_on: str | None = None
    where: str | None = None
    group_by: str | None = None
    having: str | None = None

    def __call__(self, rows: DataFrame, right_df: DataFrame | None = None) -> DataFrame:
        """Apply the view to DataFrames."""
        if self.join_on:
            rows = rows.join(right_df, self.join_on)
        if self.where:
            rows = rows.filter(self.where)
        if not self.group_by:
            return rows.selectExpr(*self.columns)
        aggregated_df = rows.groupBy(self.group_by).agg(*map(F.expr, self.columns))
        return aggregated_df.filter(self.having) if self.having else aggregated_df

    def sql(self, table: str, right_table: str | None = None) -> str:
        """Render the view as a SQL query over the named tables."""
        clauses = [
            f"SELECT {', '.join(filter(None, [self.group_by, *self.columns]))} FROM {table}",
            self.join_on and f"JOIN {right_table} USING ({self.join_on})",
            self.where and f"WHERE {self.where}",
            self.group_by and f"GROUP BY {self.group_by}",
        ]
        query = " ".join(filter(None, clauses))
        return f"SELECT * FROM ({query}) WHERE {self.having}" if self.having else query
