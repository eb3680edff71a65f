"""String checks: blanks, lengths, LIKE patterns, regular expressions and casing.

The pattern rules accept one or more patterns. With ``match_on="any"`` a value must satisfy the rule for
at least one pattern; with ``"all"`` it must satisfy the rule for every pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tapmart.functions.expressions import Names, as_names, exprs, literal, quoted
from tapmart.operators.columns import with_expressions
from tapmart.operators.reshape import unpivot
from tapmart.quality.rules import Bounds, RowRule

# Matches an escape, a quoted literal or a character class (captured to preserve them), or a bare end anchor.
_END_ANCHOR = re.compile(r"(\\Q.*?\\E|\\.|\[\^?\]?(?:\\.|[^\]\\])*\])|\$", re.DOTALL)
_INLINE_MULTILINE_FLAG = re.compile(r"\(\?[a-zA-Z]*m")


def not_blank(column: str, trim: bool = True) -> RowRule:
    """Require a non-empty string, trimming leading and trailing spaces by default."""
    return RowRule(f"{'trim' if trim else ''}({column}) <> ''", f"length({column})")


def length_in_range(
    column: str, low: int | None = None, high: int | None = None, strict: bool = False
) -> RowRule:
    """Require the string length, in code points, to be within bounds."""
    return RowRule(Bounds(low, high, strict)(f"length({column})"), f"length({column})")


def length_equals(column: str, length: int) -> RowRule:
    """Require the string to have exactly ``length`` characters."""
    return length_in_range(column, length, length)


def like(column: str, patterns: Names, match_on: str = "any") -> RowRule:
    """Require a full LIKE match. ``%`` matches any substring and ``_`` one character; there is no escape character."""
    return _combine_predicates(
        column, _like_predicates(column, "LIKE", patterns), match_on
    )


def not_like(column: str, patterns: Names, match_on: str = "any") -> RowRule:
    """Require the string not to match, using the same wildcards as :func:`like`."""
    return _combine_predicates(
        column, _like_predicates(column, "NOT LIKE", patterns), match_on
    )


def regex(
    column: str, patterns: Names, match_on: str = "any", flags: str = ""
) -> RowRule:
    """Require a Java regex match anywhere in the string. ``flags`` may contain ``i``, ``m`` and ``s``."""
    return _combine_predicates(
        column, _regex_predicates(column, "RLIKE", patterns, flags), match_on
    )


def not_regex(
    column: str, patterns: Names, match_on: str = "any", flags: str = ""
) -> RowRule:
    """Require the string to contain no match, using the same syntax as :func:`regex`."""
    return _combine_predicates(
        column, _regex_predicates(column, "NOT RLIKE", patterns, flags), match_on
    )


def _like_predicates(column: str, operator: str, patterns: Names) -> Iterable[str]:
    escaped_patterns = (pattern.replace("\\", "\\\\") for pattern in as_names(patterns))
    return (f"({column}) {operator} {literal(pattern)}" for pattern in escaped_patterns)


def _regex_predicates(
    column: str, operator: str, patterns: Names, flags: str
) -> Iterable[str]:
    if set(flags) - set("ims"):
        raise ValueError(f"flags may hold i, m and s, not {flags!r}.")
    patterns_with_flags = (
        f"(?{flags}){pattern}" if flags else pattern for pattern in as_names(patterns)
    )
    return (
        f"({column}) {operator} {literal(_use_strict_end_anchor(pattern))}"
        for pattern in patterns_with_flags
    )


def _use_strict_end_anchor(pattern: str) -> str:
    """Anchor ``$`` to the end of input unless multiline, as Java's ``$`` also matches before a trailing newline."""
    if _INLINE_MULTILINE_FLAG.search(pattern):
        return pattern
    return _END_ANCHOR.sub(lambda match: match[1] or r"\z", pattern)


def _combine_predicates(
    column: str, predicates: Iterable[str], match_on: str
) -> RowRule:
    operators = {"any": " OR ", "all": " AND "}
    if match_on not in operators:
        raise ValueError(f"match_on must be 'any' or 'all', not {match_on!r}.")
    return RowRule(
        operators[match_on].join(predicates) or str(match_on == "all"), column
    )


def inconsistent_casing(rows: DataFrame, columns: Names) -> DataFrame:
    """Return each ``column_name`` and ``lower_value`` with multiple case variants, counted in ``spellings``."""
    projected_df = with_expressions(rows, columns).select(
        *map(quoted, as_names(columns))
    )
    variants_df = unpivot(projected_df, keep=(), field_name="column_name").distinct()
    return (
        variants_df.groupBy(*exprs("column_name", "lower(value) AS lower_value"))
        .agg(*exprs("count(value) AS spellings"))
        .filter("spellings > 1")
    )


def casing_summary(rows: DataFrame, column: str) -> DataFrame:
    """Return one row if a column has more distinct values, including null, than distinct lowercase strings."""
    return (
        rows.selectExpr(f"{column} AS value")
        .distinct()
        .selectExpr(
            "count(1) AS spellings", "count(DISTINCT lower(value)) AS lower_values"
        )
        .filter("spellings <> lower_values")
    )
