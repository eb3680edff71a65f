"""Helpers for passing columns, names and constants into Spark expressions."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str
Constant = str | int | float | bool | Decimal | dt.date | None
Names = str | Iterable[str]


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def as_names(names: Names) -> list[str]:
    """Return one or more names as a deduplicated list, treating a string as one name rather than an iterable."""
    return [names] if isinstance(names, str) else list(dict.fromkeys(names))


def exprs(*sql_exprs: str) -> list[Column]:
    """Parse SQL expressions into columns, for methods such as ``agg`` that have no ``selectExpr`` equivalent."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a Python constant as a SQL literal. A ``datetime`` is treated as wall-clock time (``TIMESTAMP_NTZ``)."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value}D" if math.isfinite(value) else f"double('{value}')"
        case Decimal():
            return f"{value}BD"
        case dt.datetime():
            return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None)}'"
        case dt.date():
            return f"DATE '{value}'"
        case str():
            # Spark applies variable substitution to ${...} even inside quotes.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
    raise TypeError(f"Cannot write {value!r} as a SQL constant.")
