"""Skew-resistant joins between a large table and a lookup table of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tapmart.functions.expressions import Names, as_names, quoted
from tapmart.limits import BROADCAST_BYTES, SHUFFLE_PARTITIONS

_SALT = "_salt"
_MAX_SALTS = 1024
_MIN_HOT_KEY_FRACTION = 1e-4
_ROW_OVERHEAD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per join key. Null keys never match.

    The dimension is measured first and broadcast if it is within the size threshold. Otherwise a shuffle join
    is used, with hot keys salted across tasks and their dimension rows replicated for each salt.
    Both inputs may be read twice, so materialize any that is expensive to compute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps or drops fact rows; it cannot do a {how!r} join."
        )
    join_keys = as_names(on)
    if measure_size_bytes(dimension) <= BROADCAST_BYTES.of(facts.sparkSession):
        return facts.join(broadcast(dimension), join_keys, how)
    return _salted_join(facts, dimension, join_keys, how)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size in bytes by scanning the rows, since file sizes greatly understate it."""
    variable_sizes = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    fixed_size = f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"
    return df.selectExpr(
        f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0)"
    ).first()[0]


def _salted_join(
    facts: DataFrame, dimension: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    num_partitions = SHUFFLE_PARTITIONS.of(facts.sparkSession)
    key_hash = f"xxhash64({', '.join(map(quoted, join_keys))})"
    # freqItems returns at most 1 / support keys, including every key that would fill half a partition.
    support = max(0.5 / num_partitions, _MIN_HOT_KEY_FRACTION)
    hot_hashes = (
        facts.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], support)
        .first()[0]
    )
    if not hot_hashes:
        return facts.join(dimension, join_keys, how)

    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    num_salts = min(4 * num_partitions, _MAX_SALTS)
    # Derive the salt from the row's content so that partitioning is deterministic across task retries.
    salted_facts = facts.selectExpr(
        "*", f"if({is_hot}, pmod(hash(*), {num_salts}), 0) AS {_SALT}"
    )
    salted_dimension = dimension.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS {_SALT}"
    )
    return salted_facts.join(salted_dimension, [*join_keys, _SALT], how).drop(_SALT)
