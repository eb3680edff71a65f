"""PageRank and connected components over edge tables with ``source`` and ``target`` columns.

Both run as iterative joins and aggregations, regardless of graph size. State is checkpointed to shared storage
every few iterations, so losing an executor only requires recomputing from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tapmart.functions.expressions import exprs, literal
from tapmart.runtime import materialize, scratch_tables

_ITERATIONS_PER_CHECKPOINT = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``weight_out``, ``weight_in`` and the weighted ``rank`` of each ``node``. The ranks sum to 1.

    ``edges`` must have one row per node pair, with a positive ``weight``. Dangling nodes distribute their rank
    over all nodes, which is equivalent to normalising the solution of ``mass = 1 + damping * inflow(mass)``.
    The largest mass change in one iteration bounds the relative error of every mass, so it is used as the
    convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("PageRank needs 0 <= damping < 1 and a positive tolerance.")
    with scratch_tables(edges.sparkSession, "page-rank") as checkpoint:
        edges = checkpoint(edges.select("source", "target", "weight"))
        nodes = checkpoint(
            edges.selectExpr(
                "stack(2, source, bigint(weight), 0L, target, 0L, bigint(weight)) AS (node, out, in)"
            )
            .groupBy("node")
            .agg(*exprs("sum(out) AS weight_out", "sum(in) AS weight_in"))
        )
        transitions = edges.join(
            nodes.withColumnRenamed("node", "source"), "source"
        ).selectExpr(
            "source AS node",
            "target",
            f"{literal(float(damping))} * weight / weight_out AS share",
        )
        # Zero-weight self-loops keep every node in each iteration and expose its previous mass.
        links = checkpoint(
            transitions.union(nodes.selectExpr("node", "node AS target", "0D AS share"))
        )

        masses, max_delta = nodes.selectExpr(
            "node", f"{literal(1 / (1 - damping))} AS mass"
        ), float("inf")
        while max_delta > tolerance:
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                masses = _propagate_mass(masses, links)
            masses = checkpoint(masses)
            max_delta = masses.selectExpr(
                "coalesce(max(abs(mass - earlier_mass)), 0D)"
            ).first()[0]

        rank = col("mass") / masses.agg(F.sum("mass")).scalar()
        return materialize(
            nodes.join(masses, "node").select(
                "node", "weight_out", "weight_in", rank.alias("rank")
            )
        )


def _propagate_mass(masses: DataFrame, links: DataFrame) -> DataFrame:
    """Run one PageRank iteration with a single shuffle.

    The output is already partitioned by the next join key, and the shuffled links are reused.
    """
    return (
        links.join(masses.hint("shuffle_hash"), "node")
        .groupBy(col("target").alias("node"))
        .agg(
            *exprs(
                "max(if(node = target, mass, NULL)) AS earlier_mass",
                "1 + sum(share * mass) AS mass",
            )
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component``, the representative node of its connected component.

    The graph is contracted until no edges remain: each node is merged into the node with the lowest hash within
    two hops. This collapses a star in one iteration and shrinks any path by a constant fraction per iteration
    (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.select("source", "target"))
        merge_history: list[DataFrame] = []
        while not merge_history or not edges.isEmpty():
            merge_history.append(
                checkpoint(_find_merge_targets(edges, seed=len(merge_history)))
            )
            edges = checkpoint(_contract_edges(edges, merge_history[-1]))

        labels = merge_history.pop().toDF("node", "component")
        for merge_targets in reversed(merge_history):
            labelled = merge_targets.join(
                labels.toDF("merged_into", "component"), "merged_into", "left"
            )
            labels = labelled.selectExpr(
                "node", "coalesce(component, merged_into) AS component"
            )
        return materialize(labels)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = expr(f"min_by(offer, xxhash64(offer, {seed}))")
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    candidates = adjacency.selectExpr(
        "neighbour", "explode(array(node, neighbour)) AS offer"
    )
    one_hop_targets = candidates.groupBy("neighbour").agg(min_hash_node.alias("offer"))
    # Using a join key that differs from the grouping key lets AQE split the skewed partitions of high-degree nodes.
    two_hop_candidates = adjacency.withColumn("via", struct("neighbour")).join(
        one_hop_targets.select(struct("neighbour").alias("via"), "offer"), "via"
    )
    return two_hop_candidates.groupBy("node").agg(min_hash_node.alias("merged_into"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(merge_targets.toDF(endpoint, f"merged_{endpoint}"), endpoint)
    endpoints = "merged_source, merged_target"
    non_loop_edges = edges.filter("merged_source <> merged_target")
    return non_loop_edges.selectExpr(
        f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
    ).distinct()
