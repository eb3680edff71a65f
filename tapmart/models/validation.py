"""Row-level validation of raw taps before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapmart.functions.expressions import exprs, literal
from tapmart.models.staging import CARD_BANKS, CARD_SEXES
from tapmart.models.trips import duration_minutes
from tapmart.operators.lookup import lookup_join
from tapmart.quality.values import columns_equal, in_range, in_set, not_null
from tapmart.runtime import materialize

PUBLISHED = "published"

# Order matters: the first failing rule determines a tap's outcome.
_REJECTION_RULES = (
    ("no_corridor", not_null("corridor_id")),
    ("no_id", not_null("trans_id")),
    ("duplicate", columns_equal("line_no", "first_line_no")),
    ("no_time", not_null("tap_in_time")),
    ("bad_card", in_set("lower(pay_card_bank)", CARD_BANKS)),
    ("bad_card", in_set("pay_card_sex", CARD_SEXES)),
    ("bad_card", not_null("pay_card_birth_date")),
    ("bad_card", in_range("pay_card_birth_date", 1920, 2020)),
    ("bad_fare", in_range("pay_amount", 0, 20_000)),
    ("bad_duration", in_range("duration_min", 0, 300)),
)


def with_outcome(taps: DataFrame) -> DataFrame:
    """Add ``outcome``: either ``published`` or the tap's rejection reason.

    Only duplicate transaction ids are joined back. This avoids sorting the wide rows by id, and also avoids
    shuffling them as long as the duplicate ids are small enough to broadcast.
    """
    duplicate_ids = materialize(
        taps.filter("trans_id IS NOT NULL")
        .groupBy("trans_id")
        .agg(*exprs("min(line_no) AS first_line_no", "count(1) AS copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN {literal(outcome)}"
        for outcome, rule in _REJECTION_RULES
    )
    return (
        lookup_join(taps, duplicate_ids, "trans_id")
        .withColumn("duration_min", duration_minutes(col("tap_out_stops").isNotNull()))
        .selectExpr(
            *taps.columns,
            f"CASE {when_clauses} ELSE {literal(PUBLISHED)} END AS outcome",
        )
    )
