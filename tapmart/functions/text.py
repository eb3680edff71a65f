"""Surrogate key generation and URL parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from tapmart.functions.expressions import ColumnOrName, as_column

NULL_MARKER = "_surrogate_key_null_"

# Schemes that are removed, in this order, before a URL is split.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def surrogate_key(*fields: ColumnOrName, null_marker: str = NULL_MARKER) -> Column:
    """Return the MD5 hash of the fields cast to strings and joined by ``-``, with nulls replaced by ``null_marker``.

    Keys that must match another system's should be built from strings, integers and dates only, because
    systems format doubles differently.
    """
    marker = lit(null_marker)
    return md5(
        concat_ws(
            "-",
            *(coalesce(as_column(field).cast("string"), marker) for field in fields),
        )
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, up to the first ``/`` or ``?``. Uses string splitting, so URLs without a scheme work too."""
    return substring_index(
        substring_index(_remove_substrings(url, HOST_SCHEMES), "/", 1), "?", 1
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first ``/`` after the scheme and the next ``?``. A bare host is returned as is."""
    address = _remove_substrings(url, PATH_SCHEMES)
    is_bare_host = ~(address.contains("/") | address.contains("?"))
    return when(is_bare_host, address).otherwise(regexp_extract(address, "/([^?]*)", 1))


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value after the first ``name=`` anywhere in the URL, up to ``&``; null if empty."""
    suffix = split_part(url, lit(f"{name}="), lit(2))
    return nullif(substring_index(suffix, "&", 1), lit(""))


def _remove_substrings(text: ColumnOrName, substrings: tuple[str, ...]) -> Column:
    text = as_column(text)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text
