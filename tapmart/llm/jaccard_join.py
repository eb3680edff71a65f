"""Exact Jaccard similarity self-join on the word shingles of documents.

Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set of distinct
shingles; a document shorter than the shingle width forms a single shingle. A document with no words has an empty
set and matches nothing, including its own duplicates.

Exact duplicates are removed first. Candidates are generated from :mod:`tapmart.llm.segments` signatures, using
corpus-wide shingle frequencies as the cost model, and each match is verified against the actual words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, when

from tapmart.functions.expressions import exprs
from tapmart.limits import IntSetting
from tapmart.llm.blocks import Block, distinct_texts, map_with_occurrences, text_digest
from tapmart.llm.corpus import (
    MAX_SORT_POSITION,
    document_key,
    unused_column_name,
    propagate_to_duplicates,
    stored_key,
    text_or_empty,
    with_fields,
    join_results,
)
from tapmart.llm.hashing import WHITESPACE_LOWER_TABLE, Words, run_starts, window_hashes
from tapmart.llm.segments import SegmentScheme
from tapmart.llm.workers import arrow_schema
from tapmart.operators.graphs import connected_components
from tapmart.runtime import Materializer, materialize, scratch_tables

# Target number of shingles on each side of a verification cell.
CELL_SHINGLES = IntSetting("spark.tapmart.cellShingles", 50_000)

_MAX_REPRESENTATIVES = 3
_SHINGLES_PER_BYTE = 1 / 6
_SET_SCHEMA = "text_id long, n_shingles long, reach long, text binary, indexed array<long>, probed array<long>"
_EDGE_SCHEMA = "source long, target long, n_common long, n_union long"


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs of distinct texts, and the mapping from each document to its representative."""

    pairs: DataFrame
    members: DataFrame


def assign_similarity_components(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Large groups of near duplicates are never expanded into all pairs. Each text is first verified against a few
    representatives that probe the same signatures, which connects most of a group. All remaining candidates across
    components are then verified, so the components match those of the full join.

    All rows are returned, including duplicates. A null or empty text forms its own component, and a component with
    only null ids has a null ``component_id``. Texts are never truncated, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as keep:
        components = _JaccardJoin(docs, threshold, shingle_words, keep).classes()
        first_id = f"nullif(first.place, {MAX_SORT_POSITION}) AS first_id"
        joined, result_col = _join_results_by_digest(
            docs, components.selectExpr("digest", "n_shingles", first_id), keep
        )
    size = col(result_col)["n_shingles"]
    component = when(size > 0, col(result_col)["first_id"]).otherwise(
        col("doc_id").cast("long")
    )
    return with_fields(
        joined, struct(size.alias("n_shingles"), component.alias("component_id"))
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row for the first document in each component found by :func:`assign_similarity_components`."""
    with scratch_tables(docs.sparkSession, "jaccard") as keep:
        components = _JaccardJoin(docs, threshold, shingle_words, keep).classes()
        first_docs = materialize(
            components.filter(col("first") == stored_key()).selectExpr(
                "first AS key", "n_shingles"
            )
        )
    key_col, size_col, row_number_col = (
        unused_column_name(docs, name) for name in ("key", "n_shingles", "copy")
    )
    return (
        docs.select("*", document_key().alias(key_col))
        .join(first_docs.toDF(key_col, size_col), key_col, "left")
        .filter(col(size_col).isNotNull() | ~text_or_empty().rlike(r"\S"))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, size_col, row_number_col)
    )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> SimilarPairs:
    """Return all similar pairs of distinct texts, identifying each text by its smallest ``doc_id``.

    ``pairs`` has ``doc_a``, ``doc_b``, ``n_common`` and ``n_union``; ``members`` is the input with a
    ``representative_id``. The number of pairs is quadratic in the size of a near-duplicate group, which
    :func:`assign_similarity_components` avoids.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as keep:
        join = _JaccardJoin(docs, threshold, shingle_words, keep)
        id_map = join.texts.selectExpr(
            "text_id",
            "digest",
            f"nullif(place, {MAX_SORT_POSITION}) AS representative_id",
        )
        edges = join.every_link()
        for endpoint in ("source", "target"):
            edges = edges.join(
                id_map.drop("digest").toDF(endpoint, f"{endpoint}_id"), endpoint
            )
        is_ordered = "coalesce(source_id <= target_id, target_id IS NULL)"
        id_exprs = (
            f"if({is_ordered}, source_id, target_id) AS doc_a",
            f"if({is_ordered}, target_id, source_id) AS doc_b",
        )
        pairs = materialize(edges.selectExpr(*id_exprs, "n_common", "n_union"))
        joined, result_col = _join_results_by_digest(docs, id_map.drop("text_id"), keep)
    return SimilarPairs(pairs, with_fields(joined, col(result_col)).drop(result_col))


def _join_results_by_digest(
    docs: DataFrame, results: DataFrame, keep: Materializer
) -> tuple[DataFrame, str]:
    """Apply :func:`join_results` to results keyed by ``digest``, avoiding skew from duplicate texts."""
    doc_digests = keep(
        docs.select(document_key().alias("key"), text_digest().alias("digest"))
    )
    return join_results(
        docs,
        document_key(),
        materialize(propagate_to_duplicates(doc_digests, results, "digest")),
    )


class _JaccardJoin:
    """The stages of a Jaccard self-join.

    The ``party`` column identifies a cluster of texts already known to be connected, using one member's id. The
    ``reach`` column is the size of the largest shingle set that a text could match.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, keep: Materializer
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The join needs 0 < threshold <= 1 and at least one word per shingle."
            )
        self._threshold = Fraction(str(threshold))
        self._width = shingle_words
        self._keep = keep
        self.texts = keep(distinct_texts(docs))
        hash_fn = partial(_all_shingle_hashes, shingle_words)
        signature_fn = partial(
            _compute_set_signatures, SegmentScheme(self._threshold), shingle_words
        )
        self._sets = keep(
            map_with_occurrences(
                docs, self.texts, hash_fn, _SHINGLES_PER_BYTE, signature_fn, _SET_SCHEMA
            )
        )
        self._linkable = self._sets.filter("reach IS NOT NULL")
        self._alone = self._linkable.withColumn("party", col("text_id"))

    def classes(self) -> DataFrame:
        """Return the distinct texts with ``n_shingles`` and ``first``, the key of their component's first document."""
        clusters = connected_components(
            self._verified(self._leader_visits(), self._alone)
        ).toDF("text_id", "party")
        members = self._linkable.join(clusters, "text_id", "left").withColumn(
            "party", coalesce("party", "text_id")
        )
        cross_cluster_edges = self._keep(
            self._verified(self._candidate_visits(members), members)
        )
        if not cross_cluster_edges.isEmpty():
            edges = clusters.toDF("source", "target").union(
                cross_cluster_edges.select("source", "target")
            )
            clusters = connected_components(edges).toDF("text_id", "party")

        clustered_texts = self.texts.join(clusters, "text_id")
        first_docs = self._keep(
            clustered_texts.groupBy("party").agg(F.min(stored_key()).alias("first"))
        )
        return (
            self.texts.join(self._sets.select("text_id", "n_shingles"), "text_id")
            .join(clusters.join(first_docs, "party"), "text_id", "left")
            .withColumn("first", coalesce("first", stored_key()))
        )

    def every_link(self) -> DataFrame:
        """Return each similar pair of distinct texts exactly once."""
        pair_cols = "text_id, party"
        candidates = self._candidate_visits(self._alone).selectExpr(
            f"least({pair_cols})", f"greatest({pair_cols})"
        )
        return self._verified(
            candidates.toDF("text_id", "party").distinct(), self._alone
        )

    def _leader_visits(self) -> DataFrame:
        """Pair each text with the most frequent representatives of its probed signatures.

        A signature's representative is the probing text with the largest ``reach``.
        """
        priority_expr = (
            "shiftleft(reach, 32) + (xxhash64(text_id) & 4294967295) AS merit"
        )
        probes = self._linkable.selectExpr(
            "text_id", priority_expr, "explode(probed) AS signature"
        )
        representatives = self._keep(
            probes.groupBy("signature")
            .agg(*exprs("max_by(text_id, merit) AS party", "count(1) AS probers"))
            .filter("probers > 1")
            .drop("probers")
        )
        return (
            probes.join(representatives, "signature")
            .filter("text_id <> party")
            .groupBy("text_id", "party")
            .count()
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY text_id ORDER BY count DESC, party) AS choice",
            )
            .filter(f"choice <= {_MAX_REPRESENTATIVES}")
            .select("text_id", "party")
        )

    @staticmethod
    def _candidate_visits(members: DataFrame) -> DataFrame:
        """Pair each text with every other cluster that indexes a signature it probes and passes the size filter."""
        index = (
            members.selectExpr(
                "party", "n_shingles", "reach", "explode(indexed) AS signature"
            )
            .groupBy("signature", "party")
            .agg(*exprs("min(n_shingles) AS smallest", "max(reach) AS farthest"))
        )
        return (
            members.selectExpr(
                "text_id",
                "party AS home",
                "n_shingles",
                "reach",
                "explode(probed) AS signature",
            )
            .join(index, "signature")
            .filter("party <> home AND smallest <= reach AND n_shingles <= farthest")
            .select("text_id", "party")
            .distinct()
        )

    def _verified(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Verify (text, cluster) candidates, returning at least one edge for each that has a match.

        A cluster's members and the texts probing it are hashed into buckets (counted by ``tiles`` and ``shifts``,
        respectively), and each pair of buckets is compared in a separate grid cell. This keeps tasks small even for
        very large clusters or frequently probed texts.
        """
        cell_size = CELL_SHINGLES.of(members.sparkSession)
        weights = members.selectExpr("text_id", "party", "n_shingles + 100 AS weight")
        probes = candidates.join(weights.drop("party"), "text_id").withColumn(
            "is_visitor", lit(True)
        )
        assignments = self._keep(
            probes.unionByName(weights.withColumn("is_visitor", lit(False)))
        )
        probe_buckets, member_buckets = (
            f"ceil(sum(weight) FILTER (WHERE {side}) / {cell_size})"
            for side in ("is_visitor", "!is_visitor")
        )
        grids = (
            assignments.groupBy("party")
            .agg(*exprs(f"{probe_buckets} AS shifts", f"{member_buckets} AS tiles"))
            .filter("shifts > 0")
        )
        cell_expr = "if(is_visitor, other * shifts + own, own * shifts + other) AS cell"
        assignments = (
            assignments.join(self._keep(grids), "party")
            .selectExpr(
                "*",
                "pmod(xxhash64(text_id), if(is_visitor, shifts, tiles)) AS own",
                "explode(sequence(0L, if(is_visitor, tiles, shifts) - 1)) AS other",
            )
            .selectExpr("text_id", "party", "is_visitor", cell_expr)
        )
        return (
            assignments.join(self._linkable.select("text_id", "text"), "text_id")
            .repartition("party", "cell")
            .sortWithinPartitions("party", "cell", "is_visitor", "text_id")
            .mapInArrow(
                partial(
                    _verify_cells,
                    self._threshold,
                    self._width,
                    arrow_schema(_EDGE_SCHEMA),
                ),
                _EDGE_SCHEMA,
            )
        )


def _shingle_hash_sets(width: int, texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text."""
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    shingles = window_hashes(words.hashes, width)
    for start, end in words.ranges():
        if end - start >= width:
            hashes = np.sort(shingles[start : end - width + 1])
            yield hashes[run_starts(hashes)]
        else:
            yield window_hashes(words.hashes[start:end], max(end - start, 1))


def _all_shingle_hashes(width: int, texts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *_shingle_hash_sets(width, texts)])


def _compute_set_signatures(
    scheme: SegmentScheme, width: int, block: Block
) -> list[tuple]:
    """Compute each text's shingle count, and its signatures if it shares enough shingles for a match to be possible."""
    hash_sets = [
        hashes
        for chunk in block.chunks()
        for hashes in _shingle_hash_sets(width, block.texts[chunk])
    ]
    other_occurrences = (
        block.occurrences(np.concatenate([np.empty(0, np.uint64), *hash_sets])) - 1
    )
    counts_per_set = np.split(
        other_occurrences,
        np.cumsum([len(hashes) for hashes in hash_sets], dtype=np.int64),
    )
    rows = []
    for text_id, text, hashes, counts in zip(
        block.rows["text_id"].to_pylist(), block.texts, hash_sets, counts_per_set
    ):
        size = len(hashes)
        n_shared = int(np.count_nonzero(counts))
        if size and n_shared >= scheme.smallest_partner(size):
            max_match_size = scheme.largest_partner(size, n_shared)
            rows.append(
                (
                    text_id,
                    size,
                    max_match_size,
                    text,
                    scheme.indexed(hashes, counts),
                    scheme.probed(hashes, counts),
                )
            )
        else:
            rows.append((text_id, size, None, None, None, None))
    return rows


def _shingles(text: bytes, width: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def _verify_cells(
    threshold: Fraction,
    width: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's cluster members in memory and emit an edge from each probing text to its first match."""
    records = (record for batch in batches for record in batch.to_pylist())
    numerator, denominator = threshold.as_integer_ratio()

    def generate_edges() -> Iterator[dict]:
        for _, cell in itertools.groupby(records, itemgetter("party", "cell")):
            shingles_by_member: dict[int, set[bytes]] = {}
            for record in cell:
                shingles = _shingles(record["text"], width)
                if not record["is_visitor"]:
                    shingles_by_member[record["text_id"]] = shingles
                    continue
                for member_id, member_shingles in shingles_by_member.items():
                    n_common = len(shingles & member_shingles)
                    n_union = len(shingles) + len(member_shingles) - n_common
                    if n_common * denominator >= n_union * numerator:
                        yield {
                            "source": record["text_id"],
                            "target": member_id,
                            "n_common": n_common,
                            "n_union": n_union,
                        }
                        break

    edges = generate_edges()
    while rows := list(itertools.islice(edges, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, schema)
