"""Define a suite of data quality checks and evaluate them in a single query.

A suite maps each table name to a list of checks, in TOML, JSON or YAML::

    taps = [
      { check = "not_null", column = "trans_id" },
      { check = "mean", column = "pay_amount", by = "corridor_id", high = 9000, severity = "warn" },
      { check = "relationship", column = "corridor_id", other = "corridors", where = "pay_amount > 0" },
    ]

``check`` is a kind from :data:`tapmart.quality.catalog.CHECK_KINDS`. The fields of :class:`Check` apply to
every kind; all other entries are kind-specific options. Expressions run as SQL, so suites must be trusted input.
"""

from __future__ import annotations

import json
import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs, literal
from tapmart.operators.columns import group_by_expressions
from tapmart.operators.union import union_all
from tapmart.quality.catalog import CHECK_KINDS, GroupRule, QueryRule, Rule, ValueRule
from tapmart.quality.metrics import find_failing_groups
from tapmart.quality.rules import (
    MetricRule,
    RowRule,
    broken_rows,
    count_violations_by_value,
)

SEVERITIES = ("error", "warn")
_COMMON_FIELDS = (
    "name",
    "column",
    "where",
    "other",
    "other_where",
    "severity",
    "tolerated",
)


@dataclass(frozen=True)
class Check:
    """Definition of a single check on a table.

    ``where`` filters the input rows. ``other`` and ``other_where`` specify the second table of a comparison,
    which defaults to the same table. If the failure count exceeds ``tolerated``, the status is ``severity``.
    ``shown_kind`` is an optional display name for the kind in the report, for authors who use a different name.
    """

    table: str
    kind: str
    column: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    name: str | None = None
    where: str | None = None
    other: str | None = None
    other_where: str | None = None
    severity: str = "error"
    tolerated: int = 0
    shown_kind: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in CHECK_KINDS:
            raise ValueError(
                f"{self.label}: unknown check; choose from {', '.join(CHECK_KINDS)}."
            )
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"{self.label}: severity must be one of {', '.join(SEVERITIES)}."
            )
        try:
            self.rule()
        except (TypeError, ValueError) as error:
            raise ValueError(f"{self.label}: {error}") from error

    @property
    def label(self) -> str:
        return self.name or ".".join(filter(None, (self.table, self.column, self.kind)))

    def rule(self) -> Rule:
        """Build the rule for this check's kind and options."""
        column_kwargs = {} if self.column is None else {"column": self.column}
        return CHECK_KINDS[self.kind](**column_kwargs, **self.options)


def parse_suite(config: Mapping[str, Sequence[Mapping[str, object]]]) -> list[Check]:
    """Parse a suite config into checks. Raises ``ValueError`` if a definition is invalid."""
    return [
        Check(
            table,
            entry.get("check"),
            options={
                key: value
                for key, value in entry.items()
                if key not in ("check", *_COMMON_FIELDS)
            },
            **{key: value for key, value in entry.items() if key in _COMMON_FIELDS},
        )
        for table, entries in config.items()
        for entry in entries
    ]


def load_suite(path: str | Path) -> list[Check]:
    """Load checks from a ``.toml``, ``.json`` or ``.yaml`` file. YAML requires PyYAML."""
    path = Path(path)
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    if path.suffix not in parsers:
        raise ValueError(
            f"A suite must be one of {', '.join(parsers)}, not {path.name}."
        )
    return parse_suite(parsers[path.suffix](path.read_text(encoding="utf-8")))


def _parse_yaml(text: str) -> Mapping:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "Reading a YAML suite needs PyYAML; TOML and JSON need nothing."
        ) from error
    return yaml.safe_load(text)


def run_suite(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its 1-based ``check_no``, ``failures`` and ``status``.

    Every check runs even if others fail. Row and value rules on the same DataFrame share one scan,
    metric rules with the same filter and grouping share one aggregation, and identical queries run once.
    """
    if not checks:
        raise ValueError("The suite has no checks.")
    if missing_tables := referenced_tables(checks) - tables.keys():
        raise ValueError(
            f"The suite names tables that were not given: {', '.join(sorted(missing_tables))}."
        )
    metadata_sql = ", ".join(
        f"struct({literal(c.label)} AS check_name, {literal(c.table)} AS table_name,"
        f" string({literal(c.column)}) AS column_name, {literal(c.shown_kind or c.kind)} AS check_type,"
        f" {literal(c.severity)} AS severity, bigint({literal(c.tolerated)}) AS tolerated)"
        for c in checks
    )
    return (
        union_all(
            counts_df.toDF("check_no", "failures")
            for counts_df in _failure_counts(tables, checks)
        )
        .groupBy("check_no")
        .agg(*exprs("coalesce(sum(failures), 0) AS failures"))
        .selectExpr("*", f"element_at(array({metadata_sql}), check_no) AS declared")
        .selectExpr(
            "check_no",
            "declared.* EXCEPT (tolerated)",
            "failures",
            "if(failures > declared.tolerated, declared.severity, 'pass') AS status",
        )
    )


def find_violations(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """Return the rows, values or groups that violate a check; empty if and only if it has no failures."""
    df = tables[check.table].filter(check.where or "true")
    match check.rule():
        case RowRule() as rule:
            return broken_rows(df, rule)
        case ValueRule(rule):
            return count_violations_by_value(df, {check.label: rule}).drop("check_name")
        case GroupRule(rule, by):
            return find_failing_groups(df, rule, by)
        case rule:
            return rule.find(*_filtered_inputs(tables, check, rule)).filter(
                rule.failing
            )


def referenced_tables(checks: Sequence[Check]) -> set[str]:
    """Return the names of all tables that the checks read."""
    return {name for check in checks for name in (check.table, check.other) if name}


def _failure_counts(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield DataFrames of check numbers and partial failure counts, which sum to each check's total."""
    row_rules: dict[DataFrame, dict[int, RowRule]] = defaultdict(dict)
    value_rules: dict[DataFrame, dict[int, RowRule]] = defaultdict(dict)
    metric_rules: dict[tuple, dict[int, MetricRule]] = defaultdict(dict)
    checks_by_query: dict[tuple, dict[int, Check]] = defaultdict(dict)
    for check_no, check in enumerate(checks, 1):
        df = tables[check.table]
        match check.rule():
            case RowRule() as rule:
                row_rules[df][check_no] = rule.only_where(check.where)
            case ValueRule(rule):
                value_rules[df][check_no] = rule.only_where(check.where)
            case GroupRule(rule, by):
                metric_rules[df, check.where, by][check_no] = rule
            case QueryRule():
                inputs = df, check.where, tables.get(check.other), check.other_where
                checks_by_query[inputs, check.kind, check.column, repr(check.options)][
                    check_no
                ] = check

    # Some queries return no row for a passing check, so seed every check with a zero count.
    seed_df = tables[checks[0].table].sparkSession.range(
        1, len(checks) + 1, numPartitions=1
    )
    yield seed_df.selectExpr("int(id)", "0L")
    for df in {**row_rules, **value_rules}:
        yield _count_row_and_value_failures(df, row_rules[df], value_rules[df])
    for equivalent_checks in checks_by_query.values():
        yield _count_query_failures(tables, equivalent_checks)
    for (df, where, by), rules in metric_rules.items():
        yield _count_group_failures(df.filter(where or "true"), by, rules)


def _filtered_inputs(
    tables: Mapping[str, DataFrame], check: Check, rule: QueryRule
) -> list[DataFrame]:
    other_where = check.other_where or (check.where if rule.shares_filter else None)
    table_filters = [
        (check.table, check.where),
        (check.other or check.table, other_where),
    ]
    return [
        tables[name].filter(where or "true")
        for name, where in table_filters[: rule.tables]
    ]


def _count_row_and_value_failures(
    df: DataFrame, row_rules: Mapping[int, RowRule], value_rules: Mapping[int, RowRule]
) -> DataFrame:
    """Count failures in one scan by grouping on invalid values; rows with no invalid value share one group."""
    invalid_value_exprs = (
        f"if({rule.broken}, coalesce('=' || string({rule.observed}), 'null'), NULL) AS _v{check_no}"
        for check_no, rule in value_rules.items()
    )
    count_exprs = (
        f"count_if({rule.broken}) AS _c{check_no}"
        for check_no, rule in row_rules.items()
    )
    grouped_df = df.groupBy(*exprs(*invalid_value_exprs)).agg(
        *exprs("count(1) AS _rows", *count_exprs)
    )
    if not value_rules:
        return grouped_df.selectExpr(
            _unpivot_failures_sql({check_no: f"_c{check_no}" for check_no in row_rules})
        )
    stack_rows = [f"{check_no}, string(NULL), _c{check_no}" for check_no in row_rules]
    stack_rows += [f"{check_no}, _v{check_no}, 0L" for check_no in value_rules]
    return (
        grouped_df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_no, offence, broken_rows)"
        )
        .groupBy("check_no", "offence")
        .agg(*exprs("if(offence IS NULL, sum(broken_rows), 1) AS failures"))
        .drop("offence")
    )


def _count_query_failures(
    tables: Mapping[str, DataFrame], equivalent_checks: Mapping[int, Check]
) -> DataFrame:
    check = next(iter(equivalent_checks.values()))
    counts_df = find_violations(tables, check).selectExpr(
        f"{check.rule().failures} AS failures"
    )
    return counts_df.selectExpr(
        _unpivot_failures_sql(dict.fromkeys(equivalent_checks, "failures"))
    )


def _count_group_failures(
    df: DataFrame, by: Sequence[str], rules: Mapping[int, MetricRule]
) -> DataFrame:
    metrics = exprs(
        *(f"{rule.metric} AS _m{check_no}" for check_no, rule in rules.items())
    )
    failure_predicates = {
        check_no: f"NOT ({rule.holds(f'_m{check_no}')})"
        for check_no, rule in rules.items()
    }
    return (
        group_by_expressions(df, by)
        .agg(*metrics)
        .selectExpr(_unpivot_failures_sql(failure_predicates))
    )


def _unpivot_failures_sql(failure_exprs: Mapping[int, str]) -> str:
    structs = (
        f"struct({check_no} AS check_no, bigint({sql}) AS failures)"
        for check_no, sql in failure_exprs.items()
    )
    return f"inline(array({', '.join(structs)}))"
