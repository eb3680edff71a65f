"""Data quality checks for the raw export and the eight models, and the model dependency graph."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs, literal
from tapmart.models.marts import MARTS
from tapmart.quality.layout import IngestRequirements
from tapmart.quality.suite import Check, load_suite, run_suite
from tapmart.runtime import materialize

RAW_VALIDATOR = IngestRequirements(
    min_rows=100_000,
    # Source columns required to build the marts.
    required_columns=(
        "trans_id",
        "pay_card_bank",
        "pay_card_sex",
        "pay_card_birth_date",
        "corridor_id",
        "corridor_name",
        "direction",
        "tap_in_stops",
        "tap_in_stops_name",
        "tap_in_stops_lat",
        "tap_in_stops_lon",
        "tap_out_stops",
        "tap_in_time",
        "tap_out_time",
        "pay_amount",
    ),
    max_null_shares={"tap_in_time": 0.01, "pay_amount": 0.05},
)

MODEL_CHECKS = tuple(load_suite(Path(__file__).with_suffix(".toml")))

STG_TRANSACTIONS = "stg_transactions"
STG_STOPS = "stg_stops"
STG_CORRIDORS = "stg_corridors"
TRIPS_ENRICHED = "int_trips_enriched"

# Direct and transitive upstream dependencies of each model.
UPSTREAM: dict[str, tuple[str, ...]] = {
    STG_TRANSACTIONS: (),
    STG_STOPS: (),
    STG_CORRIDORS: (),
    TRIPS_ENRICHED: (STG_TRANSACTIONS, STG_STOPS),
    **{mart.name: (STG_TRANSACTIONS, STG_STOPS, TRIPS_ENRICHED) for mart in MARTS},
}


def profile_raw_taps(taps: DataFrame) -> DataFrame:
    """Return the row count and tap-in time range of a raw export."""
    return taps.selectExpr(
        "count(1) AS row_count",
        "min(tap_in_time) AS first_tap_in",
        "max(tap_in_time) AS last_tap_in",
    )


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``failures`` and ``status`` of every check declared for the given models."""
    return _as_model_report(run_suite(models, _get_model_checks(models)))


def check_and_count(models: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute the :func:`check_models` report and the ``row_count`` of each ``relation`` in the same scans."""
    model_checks = _get_model_checks(models)
    # Every row fails an always-false check, so its failure count equals the row count.
    row_count_checks = [
        Check(name, "custom", options={"holds": "false"}) for name in models
    ]
    results = materialize(run_suite(models, model_checks + row_count_checks))
    row_counts = results.filter(f"check_no > {len(model_checks)}").selectExpr(
        "table_name AS relation", "failures AS row_count"
    )
    return (
        _as_model_report(results.filter(f"check_no <= {len(model_checks)}")),
        row_counts,
    )


def _get_model_checks(models: Mapping[str, DataFrame]) -> list[Check]:
    return [check for check in MODEL_CHECKS if check.table in models]


def _as_model_report(report: DataFrame) -> DataFrame:
    return report.selectExpr(
        "table_name AS model", "column_name", "check_type", "failures", "status"
    )


def summarise_checks(report: DataFrame) -> DataFrame:
    """Aggregate check counts per model and flag the models ``blocked`` by an upstream error in a strict build."""
    upstream_cases = " ".join(
        f"WHEN {literal(model)} THEN array({', '.join(map(literal, dependencies))})"
        for model, dependencies in UPSTREAM.items()
    )
    # The report has only one row per declared check, so an unpartitioned window is safe.
    failed_models = "collect_list(if(failed > 0, model, NULL)) OVER ()"
    return (
        report.groupBy("model")
        .agg(
            *exprs(
                "count(1) AS checks",
                "count_if(status = 'pass') AS passed",
                "count_if(status = 'warn') AS warned",
            ),
            *exprs("count_if(status = 'error') AS failed", "sum(failures) AS failures"),
        )
        .selectExpr(
            "*",
            f"arrays_overlap(CASE model {upstream_cases} END, {failed_models}) AS blocked",
        )
    )
