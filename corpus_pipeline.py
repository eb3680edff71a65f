"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the last preserve their
input columns, including extra ones, and keep ``n_chars`` in sync with the text. The first stage drops null and empty
texts, and the third drops duplicate rows. Null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tapmart.llm.byte_bpe import decoded_bytes, encode_texts
from tapmart.llm.corpus import text_bytes, with_fields
from tapmart.llm.decontamination import find_benchmark_overlap
from tapmart.llm.jaccard_join import drop_near_duplicates
from tapmart.llm.line_dedup import remove_repeated_lines
from tapmart.llm.quality_rules import apply_quality_rules
from tapmart.llm.queries import BYTE_RANKS, read_documents
from tapmart.llm.tokenizer_files import resolve_tokenizer_path
from tapmart.runtime import scratch_folder, scratch_tables
from tapmart.session import create_session
from tapmart.sources.inputs import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, and drop documents that are too short, repetitive or lose too much text."""
    return _apply_filter_stage(docs, apply_quality_rules, "kept", "source")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and drop documents left blank as a result."""
    return _apply_filter_stage(
        docs, remove_repeated_lines, r"n_removed_lines = 0 OR text RLIKE r'\S'"
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter_stage(
        docs, lambda df: find_benchmark_overlap(df, benchmark), "NOT contaminated"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding the ids reproduces the text)."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    round_trips = decoded_bytes(spark, "token_ids", ranks_path) == text_bytes()
    return with_fields(
        encode_texts(docs, ranks_path), struct(round_trips.alias("round_trips"))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    The final result is written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or scratch_folder(spark, "corpus")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        docs = read_documents(spark, sf_dir)
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def _apply_filter_stage(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    condition: str,
    *input_cols: str,
) -> DataFrame:
    """Apply ``operator`` and return the rows matching ``condition``, with their updated text.

    The original columns are packed into a struct to avoid name collisions with the operator's output columns.
    """
    result_df = operator(
        docs.select(
            "doc_id",
            "text",
            *input_cols,
            struct("*").withField("text", lit("")).alias("row"),
        )
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return result_df.filter(condition).select(row.alias("row")).select("row.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    encoded_df = run(create_session(), args.data_dir, args.output)
    encoded_df.selectExpr(
        "count(1) AS documents",
        "sum(n_tokens) AS tokens",
        "every(round_trips) AS round_trips",
    ).show()


if __name__ == "__main__":
    main()
