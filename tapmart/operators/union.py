"""Operators that union DataFrames by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tapmart.functions.expressions import Names, as_names, literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name, filling missing columns with null. Recursive halving keeps the plan shallow for many inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack.")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each input's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(label_column)}", "*")
        for name, df in dfs.items()
    )


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Names = (),
    exclude: Names = (),
    type_overrides: Mapping[str, str] | None = None,
    source_column: str | None = "source_table",
    where: str | None = None,
) -> DataFrame:
    """Union tables with different schemas, matching column names case-insensitively.

    Each column takes its type from the first table that has it, unless overridden. ``where`` filters every
    table before its columns are selected, and ``source_column`` records each row's source table.
    """
    included, excluded = (
        {name.lower() for name in as_names(names)} for names in (include, exclude)
    )
    if included and excluded:
        raise ValueError("Give either include or exclude, not both.")
    all_fields: dict[str, StructField] = {}
    for df in tables.values():
        for field in df.schema:
            all_fields.setdefault(field.name.lower(), field)
    selected = {
        key: field
        for key, field in all_fields.items()
        if key in (included or all_fields.keys() - excluded)
    }
    if not selected:
        raise ValueError("There are no columns to stack.")
    types = {key: field.dataType.simpleString() for key, field in selected.items()}
    types |= {
        name.lower(): data_type for name, data_type in (type_overrides or {}).items()
    }

    def align_schema(df: DataFrame) -> DataFrame:
        columns = {name.lower(): quoted(name) for name in df.columns}
        return (df.filter(where) if where else df).selectExpr(
            *(
                f"CAST({columns.get(key, 'NULL')} AS {types[key]}) AS {quoted(f.name)}"
                for key, f in selected.items()
            )
        )

    aligned_dfs = {name: align_schema(df) for name, df in tables.items()}
    return (
        union_with_label(source_column, aligned_dfs)
        if source_column
        else union_all(aligned_dfs.values())
    )
