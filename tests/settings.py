"""Shared Spark session settings for tests."""

# Low thresholds let a few hundred rows exercise the large-input code paths: group splitting and salted joins.
TIGHT_LIMITS = {
    "spark.tapmart.pieceRows": 10,
    "spark.tapmart.broadcastBytes": 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
