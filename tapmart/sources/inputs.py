"""Read Parquet inputs and register temporary views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tapmart.sources.schemas import DECLARED_TABLES, to_ddl


@contextmanager
def required_input(path: str | list[str]) -> Iterator[None]:
    """Re-raise Spark's missing-input errors as ``FileNotFoundError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No input at {path}") from error
        raise


def read_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    fields: Mapping[str, str] | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a file, directory or glob, using ``fields`` as the schema or inferring it if omitted.

    Raise ``FileNotFoundError`` if there are no files, so a build cannot overwrite valid tables with empty ones.
    """
    with required_input(path):
        df = spark.read.load(
            path, file_format, to_ddl(fields) if fields else None, **options
        )
    # Count in the JVM, because the public method would copy every file name to Python.
    if len(df._jdf.inputFiles()) == 0:
        raise FileNotFoundError(f"No input at {path}")
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, applying its declared schema if it has one."""
    return read_files(
        spark, table_path(data_dir, name), fields=DECLARED_TABLES.get(name)
    )


def read_as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so audits see the actual columns."""
    return read_files(spark, table_path(data_dir, name))


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` over ``rows``, without copying data."""
    rows.createOrReplaceTempView(name)
    return rows
