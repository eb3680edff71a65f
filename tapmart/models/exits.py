"""Predict exit stops to impute missing tap-outs.

The most frequent exit is computed in three contexts: per card on a corridor and direction, per boarding stop
on a corridor and direction, and per corridor. The candidate with the highest smoothed training accuracy is
selected, so a regular commuter's history outranks the broader contexts while a widely shared card's does not.

Only features known at boarding are used, and every prediction is an exit observed on the trip's own corridor.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from tapmart.functions.expressions import exprs, literal
from tapmart.functions.timestamps import TimeLike, wall_time
from tapmart.operators.lookup import lookup_join
from tapmart.runtime import run_concurrently, materialize

# Ordered from most to least specific. Stops are keyed by name, which is populated more often than the ID.
CONTEXTS = (
    ("corridor_id", "direction", "card_id"),
    ("corridor_id", "direction", "tap_in_stop_name"),
    ("corridor_id",),
)

# Smoothing term added to a context's trip count, so that small samples get lower confidence.
_CONFIDENCE_PSEUDOCOUNT = 0.5


def fit_exit_model(trips: DataFrame) -> list[DataFrame]:
    """Return one table per context with the most frequent ``exit_stop_id`` (lowest on ties) and its ``confidence``."""
    return run_concurrently(
        trips.sparkSession,
        [partial(_most_frequent_exits, trips, context) for context in CONTEXTS],
    )


def _most_frequent_exits(trips: DataFrame, context: tuple[str, ...]) -> DataFrame:
    columns = [*context, "tap_out_stop_id"]
    counts = (
        trips.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        .groupBy(*columns)
        .count()
    )
    mode_expr = "min_by(tap_out_stop_id, (-count, tap_out_stop_id)) AS exit_stop_id"
    confidence_expr = (
        f"max(count) / (sum(count) + {literal(_CONFIDENCE_PSEUDOCOUNT)}) AS confidence"
    )
    return materialize(counts.groupBy(*context).agg(*exprs(mode_expr, confidence_expr)))


def with_predicted_exit(trips: DataFrame, model: list[DataFrame]) -> DataFrame:
    """Add ``predicted_stop_id``, which is null only for corridors not seen in training."""
    with_candidates = trips
    for level, (context, exits) in enumerate(zip(CONTEXTS, model, strict=True)):
        candidate_expr = f"struct(confidence, {-level} AS precedence, exit_stop_id) AS _proposal_{level}"
        with_candidates = lookup_join(
            with_candidates, exits.selectExpr(*context, candidate_expr), context
        )
    best_candidate = greatest(*(f"_proposal_{level}" for level in range(len(CONTEXTS))))
    return with_candidates.select(
        *trips.columns, best_candidate["exit_stop_id"].alias("predicted_stop_id")
    )


def backtest_exits(trips: DataFrame, train_before: TimeLike) -> DataFrame:
    """Train on completed trips before ``train_before`` and return predicted and actual exits for all other trips."""
    is_training = coalesce(
        col("has_tap_out") & (col("tap_in_time") < wall_time(train_before)), lit(False)
    )
    feature_columns = sorted({name for context in CONTEXTS for name in context})
    holdout = trips.filter(~is_training).selectExpr(
        "line_no", *feature_columns, "tap_out_stop_id AS actual_stop_id"
    )
    predictions = with_predicted_exit(
        holdout, fit_exit_model(trips.filter(is_training))
    )
    return predictions.select(
        "line_no", "corridor_id", "actual_stop_id", "predicted_stop_id"
    )
