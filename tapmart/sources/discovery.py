"""Find catalog tables by name so they can be unioned."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapmart.functions.expressions import quoted


def find_tables(
    spark: SparkSession,
    pattern: str,
    exclude: str = "",
    schema_pattern: str | None = None,
    among: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Return the tables and views whose names match ``pattern`` but not ``exclude``, using SQL ``ILIKE``.

    By default, search the current schema and the session's temporary views. With ``schema_pattern``, search
    every matching schema and return qualified names. ``among`` restricts the search to the given table names.
    The result is sorted by name and can be passed to :func:`tapmart.operators.union.union_tables`.
    """
    name_matches = col("tableName").ilike(pattern) & ~col("tableName").ilike(exclude)
    if schema_pattern is None:
        identifiers = [
            (row.tableName,)
            for row in spark.sql("SHOW TABLES").filter(name_matches).collect()
        ]
    else:
        schemas = (
            spark.sql("SHOW NAMESPACES")
            .filter(col("namespace").ilike(schema_pattern))
            .collect()
        )
        identifiers = [
            (schema.namespace, row.tableName)
            for schema in schemas
            for row in spark.sql(f"SHOW TABLES IN {schema.namespace}")
            .filter(name_matches)
            .collect()
            if not row.isTemporary
        ]
    return {
        ".".join(parts): spark.table(".".join(map(quoted, parts)))
        for parts in sorted(identifiers)
        if among is None or parts[-1] in among
    }


def find_tables_by_prefix(
    spark: SparkSession, prefix: str, exclude: str = "", schema: str | None = None
) -> dict[str, DataFrame]:
    """Return the tables whose names start with ``prefix``. See :func:`find_tables`."""
    return find_tables(spark, f"{prefix}%", exclude, schema)
