"""Schema and data volume checks. Column name comparisons are case-insensitive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tapmart.functions.expressions import Names, as_names, literal, quoted


@dataclass(frozen=True)
class SchemaRule:
    """A predicate on a table's schema, evaluated without reading rows."""

    holds: Callable[[StructType], bool]


def _lowercase_names(names: Iterable[str]) -> list[str]:
    return [name.lower() for name in names]


def column_exists(column: str, position: int | None = None) -> SchemaRule:
    """Require the column to exist, optionally at the given 1-based position."""
    position_slice = slice(None) if position is None else slice(position - 1, position)
    return SchemaRule(
        lambda schema: column.lower() in _lowercase_names(schema.names)[position_slice]
    )


def has_columns(columns: Names) -> SchemaRule:
    """Require all of the given columns to be present."""
    return SchemaRule(
        lambda schema: set(_lowercase_names(schema.names)).issuperset(
            _lowercase_names(as_names(columns))
        )
    )


def lacks_columns(columns: Names) -> SchemaRule:
    """Require all of the given columns to be absent."""
    return SchemaRule(
        lambda schema: set(_lowercase_names(schema.names)).isdisjoint(
            _lowercase_names(as_names(columns))
        )
    )


def columns_match(columns: Names, ordered: bool = False) -> SchemaRule:
    """Require exactly the given columns, in the same order if ``ordered``."""
    collection_type = list if ordered else set
    return SchemaRule(
        lambda schema: collection_type(_lowercase_names(schema.names))
        == collection_type(_lowercase_names(as_names(columns)))
    )


def column_count(low: int = 0, high: int | None = None) -> SchemaRule:
    """Require the column count to be within inclusive bounds."""
    return SchemaRule(
        lambda schema: low <= len(schema) and (high is None or len(schema) <= high)
    )


def column_count_matches(other: DataFrame) -> SchemaRule:
    """Require the same column count as ``other``."""
    return column_count(len(other.columns), len(other.columns))


def column_type(column: str, types: Names) -> SchemaRule:
    """Require the column to have one of the given Spark SQL types. A missing column passes."""

    def has_allowed_type(schema: StructType) -> bool:
        allowed_types = [DataType.fromDDL(name) for name in as_names(types)]
        return all(
            field.dataType in allowed_types
            for field in schema
            if field.name.lower() == column.lower()
        )

    return SchemaRule(has_allowed_type)


def broken_layout(rows: DataFrame, rule: SchemaRule) -> DataFrame:
    """Return one row with the schema string as ``layout`` if the rule fails, otherwise no rows."""
    violations = rows.sparkSession.range(
        0 if rule.holds(rows.schema) else 1, numPartitions=1
    )
    return violations.selectExpr(f"{literal(rows.schema.simpleString())} AS layout")


def audit_schema(rows: DataFrame, rules: Mapping[str, SchemaRule]) -> DataFrame:
    """Return one row per ``rule_name`` with its ``passed`` flag and the table's ``row_count``."""
    result_structs = ", ".join(
        f"struct({literal(name)} AS rule_name, {rule.holds(rows.schema)} AS passed)"
        for name, rule in rules.items()
    )
    return rows.selectExpr("count(1) AS row_count").selectExpr(
        f"inline(array({result_structs}))", "row_count"
    )


@dataclass(frozen=True)
class IngestRequirements:
    """Requirements an input must meet before downstream processing."""

    min_rows: int
    required_columns: Sequence[str]
    max_null_shares: Mapping[str, float]

    def audit(self, rows: DataFrame, filled_in: Iterable[str] = ()) -> DataFrame:
        """Return each check's ``observed`` value, ``threshold`` and ``passed`` flag, computed in a single scan.

        ``detail`` lists the missing columns. A missing column counts as all null, and an empty table passes the
        null rate checks. ``filled_in`` lists columns missing from the source that a loader added as nulls.
        """
        present_cols = set(_lowercase_names(rows.columns))
        source_cols = present_cols.difference(_lowercase_names(filled_in))
        missing_cols = [
            name for name in self.required_columns if name.lower() not in source_cols
        ]
        result_structs = [
            _outcome("row_count", "count(1)", ">=", self.min_rows),
            _outcome(
                "required_columns",
                str(len(missing_cols)),
                "<=",
                0,
                literal(", ".join(missing_cols) or None),
            ),
        ]
        for name, threshold in self.max_null_shares.items():
            null_count_sql = (
                f"count_if({quoted(name)} IS NULL)"
                if name.lower() in present_cols
                else "count(1)"
            )
            result_structs.append(
                _outcome(
                    f"{name}_nulls",
                    f"try_divide({null_count_sql}, count(1))",
                    "<=",
                    threshold,
                )
            )
        return rows.selectExpr(
            f"array({', '.join(result_structs)}) AS outcomes"
        ).selectExpr("inline(outcomes)")


def _outcome(
    name: str, observed: str, comparison: str, threshold: float, detail: str = "NULL"
) -> str:
    threshold_sql = literal(float(threshold))
    return (
        f"struct({literal(name)} AS check_name, double({observed}) AS observed, {threshold_sql} AS threshold,"
        f" coalesce({observed} {comparison} {threshold_sql}, true) AS passed, string({detail}) AS detail)"
    )
