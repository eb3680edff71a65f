"""Dimension seeds stored as CSV with a header row, so they can be read and edited by hand.

A round trip preserves whitespace, quotes, line breaks, and the distinction between nulls and empty strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tapmart.sources.inputs import required_input
from tapmart.sources.schemas import to_ddl
from tapmart.sources.tables import Table

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _reader_options() -> dict[str, object]:
    # Spark reads an unquoted empty field as nullValue, then converts every value equal to nullValue to null.
    # Using a sentinel that appears in no file therefore preserves quoted empty strings.
    return {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4(),
    }


class _CsvTable(Table):
    file_format = "csv"

    def _read_options(self) -> dict[str, object]:
        return _reader_options()

    def _write_options(self) -> dict[str, object]:
        return _DIALECT


def write_seed(dimension: DataFrame, path: str, sort_key: str) -> str:
    """Overwrite the seed at ``path`` with ``dimension`` sorted by ``sort_key`` and return its data directory."""
    table = _CsvTable(dimension.sparkSession, path)
    table.replace(dimension.orderBy(asc_nulls_last(sort_key)))
    return table.folders()[0]


def read_seed(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    """Read a seed written by :func:`write_seed`, or a manually maintained CSV file, with an explicit schema.

    The read fails if the header differs from ``fields`` or a value cannot be parsed as its declared type.
    """
    input_paths = _CsvTable(spark, path).folders() or path
    with required_input(path):
        return spark.read.options(**_reader_options()).csv(input_paths, to_ddl(fields))
