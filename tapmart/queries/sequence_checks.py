"""Ordering, continuity and freshness checks on the taps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapmart.functions.expressions import exprs
from tapmart.functions.timestamps import (
    TimeLike,
    period_number,
    period_start,
    wall_time,
)
from tapmart.operators.union import union_with_label
from tapmart.quality.freshness import freshness
from tapmart.quality.sequences import (
    missing_periods,
    order_breaks,
    range_conflicts,
    sequence_gaps,
)
from tapmart.queries.layers import raw_taps, raw_trips
from tapmart.runtime import run_concurrently, materialize
from tapmart.sources.inputs import read_table


def check_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load times, tap times, revisions and corrected fares that are out of sequence in arrival order."""
    taps = raw_taps(spark, data_dir)
    taps_with_card = taps.filter("pay_card_id IS NOT NULL")
    feed = read_table(spark, data_dir, "taps_feed").filter("trans_id IS NOT NULL")
    deliveries = materialize(
        feed.select("delivery_no", "trans_id", "revision", "pay_amount").distinct()
    )

    def find_order_violations(
        df: DataFrame, column: str, order_col: str, **options: object
    ) -> DataFrame:
        violations = order_breaks(
            df, column, order_by=order_col, key=order_col, **options
        )
        return violations.selectExpr(
            f"{order_col} AS row_no", f"previous.{order_col} AS previous_row_no"
        )

    check_per_transaction = partial(
        find_order_violations, deliveries, order_col="delivery_no", by="trans_id"
    )
    checks = {
        "load_order": partial(
            find_order_violations, taps, "loaded_at", "line_no", strict=False
        ),
        "card_time": partial(
            find_order_violations,
            taps_with_card,
            "tap_in_time",
            "line_no",
            by="pay_card_id",
        ),
        "revision_step": partial(check_per_transaction, "revision", step=1),
        "fare_falls": partial(
            check_per_transaction, "pay_amount", rising=False, strict=False
        ),
    }
    return union_with_label(
        "check_name", dict(zip(checks, run_concurrently(spark, checks.values())))
    )


def check_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the export's line numbers and in each corridor's service dates."""

    def find_line_gaps() -> DataFrame:
        gaps = sequence_gaps(raw_taps(spark, data_dir), "line_no", key="line_no")
        return gaps.selectExpr(
            "previous.line_no AS previous_no", "line_no AS current_no"
        )

    def find_day_gaps() -> DataFrame:
        service_days = materialize(
            raw_trips(spark, data_dir).select("corridor_id", "trip_date").distinct()
        )
        gaps = sequence_gaps(
            service_days, "trip_date", unit="day", by="corridor_id", key="trip_date"
        )
        return gaps.selectExpr(
            "corridor_id",
            "previous.trip_date AS previous_day",
            "trip_date AS current_day",
        )

    line_gaps, day_gaps = run_concurrently(spark, [find_line_gaps, find_day_gaps])
    all_gaps = union_with_label(
        "check_name", {"line_no": line_gaps, "service_day": day_gaps}
    )
    return all_gaps.select(
        "check_name",
        "corridor_id",
        "previous_no",
        "current_no",
        "previous_day",
        "current_day",
    )


def check_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps whose time range is invalid or overlaps the same card's next trip."""
    taps_with_card = raw_taps(spark, data_dir).filter("pay_card_id IS NOT NULL")
    return range_conflicts(
        taps_with_card, "tap_in_time", "tap_out_time", by="pay_card_id", key="line_no"
    ).selectExpr(
        "line_no",
        "pay_card_id",
        "tap_in_time",
        "tap_out_time",
        "next_lower AS next_tap_in",
        "bad_range",
        "conflicts_with_next AS overlaps_next",
    )


def check_missing_periods(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2023-04-01",
    end: TimeLike = "2023-05-01",
    corridor_id: str = "ZX.68",
) -> DataFrame:
    """Find periods with no taps: service hours and two-day intervals overall, and days for the given corridor."""
    taps = raw_taps(spark, data_dir)
    # All three checks only need the distinct hours with taps, so materialize those to scan the taps once.
    hour_buckets = taps.select(
        period_number("tap_in_time", "hour"), taps.corridor_id == corridor_id
    ).distinct()
    hours = materialize(
        hour_buckets.toDF("number", "chosen").withColumn(
            "hour", period_start("number", "hour")
        )
    )
    in_service = "hour(period_start) BETWEEN 5 AND 22"
    gaps = {
        "service_hour": missing_periods(
            hours, "hour", "hour", start=start, end=end, report_where=in_service
        ),
        "corridor_day": missing_periods(
            hours.filter("chosen"), "hour", "day", start=start, end=end
        ),
        "two_days": missing_periods(hours, "hour", "day", every=2),
    }
    return union_with_label("check_name", gaps)


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2023-05-01"
) -> DataFrame:
    """Check that the table and each corridor have taps in the last two days, with and without future-dated taps."""
    taps = raw_taps(spark, data_dir)
    # All four checks only need the latest past and latest future timestamp per corridor.
    is_past = (taps.tap_in_time <= wall_time(as_of)).alias("is_past")
    latest_taps = materialize(
        taps.groupBy("corridor_id", is_past).agg(
            *exprs("max(tap_in_time) AS tap_in_time")
        )
    )
    corridor_taps = latest_taps.filter("corridor_id IS NOT NULL")
    check_recency = partial(
        freshness, column="tap_in_time", unit="day", interval=2, as_of=as_of
    )
    checks = {
        "corridor_any": check_recency(corridor_taps, by="corridor_id"),
        "corridor_past": check_recency(
            corridor_taps, by="corridor_id", ignore_future=True
        ),
        "table_any": check_recency(latest_taps),
        "table_past": check_recency(latest_taps, ignore_future=True),
    }
    return union_with_label("check_name", checks)
