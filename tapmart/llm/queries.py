"""Queries that run each corpus operator on a full input table with default settings and return a compact report."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, sha2

from tapmart.llm.byte_bpe import decoded_bytes, encode_texts, ids_digest
from tapmart.llm.chat import rotate_perspectives
from tapmart.llm.corpus import text_bytes
from tapmart.llm.decontamination import find_benchmark_overlap
from tapmart.llm.jaccard_join import assign_similarity_components
from tapmart.llm.line_dedup import remove_repeated_lines
from tapmart.llm.pseudonyms import pseudonymise
from tapmart.llm.quality_rules import apply_quality_rules
from tapmart.llm.sharding import assign_shards, shard_of
from tapmart.llm.substring_dedup import remove_repeated_substrings
from tapmart.llm.token_counts import TokenCountCache, count_tokens
from tapmart.llm.tokenizer_files import resolve_tokenizer_path
from tapmart.runtime import materialize, scratch_folder
from tapmart.sources.inputs import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

TOKEN_CACHE_SETTING = "spark.tapmart.countCache"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tapmart.pseudonymSecret"
EXAMPLE_KEY = "a published example key that protects nothing"

_RECORD_HEADER_BYTES = 16
_MIN_BYTES_PER_CORE = 2 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if its files are too small to use every core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    file_bytes = int(str(docs._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        docs.repartition(n_cores)
        if file_bytes < n_cores * _MIN_BYTES_PER_CORE
        else docs
    )


def corpus_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the named query."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the cache directory in ``spark.tapmart.countCache`` or a new one if unset."""
    cache = TokenCountCache(
        spark,
        spark.conf.get(TOKEN_CACHE_SETTING, None)
        or scratch_folder(spark, "count-cache"),
    )
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL), cache
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that occurred earlier in the corpus from each document."""
    deduplicated_df = remove_repeated_lines(read_documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations")).drop(
        "messages"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using five-word shingles and Jaccard similarity >= 0.75."""
    return assign_similarity_components(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after its source's boilerplate is removed."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = apply_quality_rules(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
        "depleted",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, with a digest of the matching item ids."""
    overlap_df = find_benchmark_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal identifiers in each text with pseudonyms.

    The key is read from ``spark.tapmart.pseudonymSecret``. If unset, a public example key is used, so anyone can
    recover the original values.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_KEY).encode()
    return pseudonymise(read_documents(spark, data_dir), key).select(
        "doc_id", "text", "n_replaced", "spans"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and a digest of its remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Report each document's record size, checksum, shard and slot, and its shard after scaling to ``n_shards + 1``."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(records), n_shards, tie_breakers=["size", "text_crc32"]
    )
    shard_after_resize = shard_of(spark, "doc_id", n_shards + 1).alias("grown_shard")
    return sharded_df.select(
        *records.columns, lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    return encode_texts(read_documents(spark, data_dir), ranks_path).select(
        "doc_id",
        "n_tokens",
        ids_digest(spark, "token_ids").alias("ids_sha256"),
        sha2(decoded_bytes(spark, "token_ids", ranks_path), 256).alias(
            "decoded_sha256"
        ),
    )
