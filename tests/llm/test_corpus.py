"""Tests for propagating per-content results to all documents with the same content."""

from __future__ import annotations

import re

from tapmart.llm.corpus import propagate_to_duplicates
from tests.comparison import assert_rows_equal, get_physical_plan


def test_propagates_results_to_large_duplicate_group_without_skew(
    spark, table, tight_limits
):
    docs_df = spark.range(3_000).selectExpr(
        "id AS key", "if(id < 2990, 0, id - 2990) AS content"
    )
    findings_df = table(
        "content bigint, finding bigint",
        *((content, 10 * content) for content in [0, *range(12)]),
    )
    propagated_df = propagate_to_duplicates(
        docs_df.union(docs_df.filter("key < 5")), findings_df, "content"
    )

    # Rows are pre-aggregated to one per salt before being shuffled on the content key alone.
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(content#\w+, \d+\).*\n\W*(\w+)",
        get_physical_plan(propagated_df),
    )
    assert len(shuffle_inputs) == 2 and shuffle_inputs[0] == "HashAggregate"
    assert_rows_equal(
        propagated_df, [(key, 10 * max(key - 2990, 0)) for key in range(3_000)]
    )
