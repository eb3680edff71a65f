"""Option lists for dashboard selectors, which must work before their source tables exist."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapmart.functions.expressions import literal, quoted
from tapmart.operators.ranking import rank_distinct_values
from tapmart.sources.inputs import read_table
from tapmart.sources.tables import Warehouse

_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


@dataclass(frozen=True)
class Selector:
    """The distinct values of a table column in rows matching ``where``, including null and the empty string.

    ``order_by`` is a SQL aggregate over each value's rows; by default the value itself is the sort key. Nulls sort
    last in either direction, and ties are broken by ascending value. ``default`` is the fallback if the table does
    not exist or no rows match.
    """

    table: str
    column: str
    where: str = "true"
    order_by: str | None = None
    descending: bool = False
    default: Sequence[str] | None = None
    time_column: str | None = None

    def choices(self, spark: SparkSession, path: str) -> DataFrame:
        """Return each ``list_value`` with its ``position`` and its first and last seen times from ``time_column``.

        ``path`` is a warehouse or data directory. A missing table raises an error unless ``default`` is set.
        """
        table = Warehouse(spark, path).table(self.table)
        try:
            df = (
                table.read() if table.exists() else read_table(spark, path, self.table)
            ).filter(self.where)
        except FileNotFoundError:
            if self.default is None:
                raise
            return self._default_choices(spark)
        if self.default and df.isEmpty():
            return self._default_choices(spark)

        value_expr = quoted(self.column)
        time_expr = quoted(self.time_column) if self.time_column else _NULL_TIMESTAMP
        time_aggs = {
            "first_seen": f"min({time_expr})",
            "last_seen": f"max({time_expr})",
        }
        ranked_df = rank_distinct_values(
            df,
            self.column,
            self.order_by or value_expr,
            self.descending,
            details=time_aggs,
        )
        return ranked_df.selectExpr(
            "position", f"string({value_expr}) AS list_value", *time_aggs
        )

    def _default_choices(self, spark: SparkSession) -> DataFrame:
        defaults_expr = f"posexplode(CAST(array({', '.join(map(literal, self.default))}) AS array<string>))"
        return spark.sql(f"SELECT * FROM {defaults_expr}").selectExpr(
            "pos + 1L AS position",
            "col AS list_value",
            f"{_NULL_TIMESTAMP} AS first_seen",
            f"{_NULL_TIMESTAMP} AS last_seen",
        )
