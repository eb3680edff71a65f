"""Publish the taps that pass validation and quarantine the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs, literal
from tapmart.models.validation import PUBLISHED, with_outcome
from tapmart.operators.union import union_all
from tapmart.sources.inputs import publish_view
from tapmart.sources.tables import Warehouse

VALIDATED_TAPS = "validated_taps"


@dataclass(frozen=True)
class PublishResult:
    """Valid taps, partitioned by ``trip_date``, and quarantined taps with all their columns and their ``outcome``."""

    published: DataFrame
    quarantine: DataFrame

    def summary(self) -> DataFrame:
        """Return the row count and revenue for each outcome."""
        agg_exprs = exprs(
            "count(1) AS row_count", "coalesce(sum(pay_amount), 0) AS revenue"
        )
        return (
            union_all([self.published, self.quarantine])
            .groupBy("outcome")
            .agg(*agg_exprs)
        )


def publish_validated(warehouse: Warehouse, taps: DataFrame) -> PublishResult:
    """Validate every tap and overwrite the published and quarantine outputs.

    Both are partitions of one table, so they are written in one pass and are always consistent.
    """
    is_published = f"outcome = {literal(PUBLISHED)}"
    routed_df = with_outcome(taps).selectExpr(
        "*",
        f"if({is_published}, 'published', 'quarantine') AS zone",
        f"if({is_published}, date(tap_in_time), NULL) AS trip_date",
    )
    stored_df = warehouse.store(
        VALIDATED_TAPS, routed_df, partition_by=("zone", "trip_date")
    )
    return PublishResult(
        publish_view(
            stored_df.filter("zone = 'published'").drop("zone"), "published_trips"
        ),
        publish_view(
            stored_df.filter("zone = 'quarantine'").drop("zone", "trip_date"),
            "quarantined_taps",
        ),
    )
