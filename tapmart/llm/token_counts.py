"""Token counting with a persistent cache that avoids re-encoding the same content with the same tokenizer."""

from __future__ import annotations

import hashlib
import importlib.metadata
import uuid
from functools import partial
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tapmart.llm.corpus import (
    as_nullable_key,
    document_key,
    propagate_to_duplicates,
    text_bytes,
    with_fields,
    join_results,
)
from tapmart.llm.tokenizer_files import loaded, read_tokenizer_file
from tapmart.llm.workers import make_text_udf
from tapmart.runtime import materialize, scratch_tables
from tapmart.sources.locations import Location


class _SentencePieceCounter:
    """Token counter for a SentencePiece ``.model`` file."""

    library = "sentencepiece"

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def normalised(self, text: str) -> str:
        return self._model.normalize(text)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))


class _JsonCounter:
    """Token counter for a Hugging Face ``tokenizers`` ``.json`` file."""

    library = "tokenizers"

    def __init__(self, model: bytes) -> None:
        self._model = tokenizers.Tokenizer.from_buffer(model)
        self._model.no_truncation()
        self._model.no_padding()
        self._added = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]

    def normalised(self, text: str) -> str:
        """Return the normalised text to hash for the cache key.

        Added tokens are matched before normalisation, so a text that contains one is keyed verbatim.
        """
        if self._model.normalizer is None or any(
            token in text for token in self._added
        ):
            return f"verbatim:{text}"
        return f"normal:{self._model.normalizer.normalize_str(text)}"

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))


_COUNTERS = {".model": _SentencePieceCounter, ".json": _JsonCounter}


class TokenCountCache:
    """Append-only Parquet cache of ``n_tokens``, keyed by ``content_digest`` and ``tokenizer_digest``.

    Rows are independently valid and each append writes its own subfolder, so concurrent or interrupted runs are safe.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)

    def read(self) -> DataFrame:
        """Read all cached counts. Concurrent runs may have written duplicate rows."""
        columns = (
            "binary(NULL) AS content_digest",
            "string(NULL) AS tokenizer_digest",
            "bigint(NULL) AS n_tokens",
        )
        empty_df = self._spark.range(0).selectExpr(*columns)
        if self._folder.last_match("append-*") is None:
            return empty_df
        return self._spark.read.schema(empty_df.schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def append(self, counts: DataFrame) -> None:
        counts.write.parquet(f"{self._folder.path}/append-{uuid.uuid4().hex}")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache: TokenCountCache, max_tokens: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, encoding only distinct content missing from the cache.

    Counts come from encoding the full text without special tokens, truncation or padding. Content is keyed by the
    SHA-256 of the text after the tokenizer's normalisation, so texts that normalise identically share an entry. A
    tokenizer is keyed by the SHA-256 of its file and library version.

    Null and empty texts have zero tokens, and invalid UTF-8 is decoded with replacement characters. Ids may be null
    or duplicated, and all input rows are preserved. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    suffix = Path(tokenizer_path).suffix
    if suffix not in _COUNTERS:
        raise ValueError(
            f"Expected a tokenizer file that ends in {' or '.join(_COUNTERS)}, not {tokenizer_path}."
        )
    kind = _COUNTERS[suffix]
    model_bytes = read_tokenizer_file(tokenizer_path)
    tokenizer_hash = hashlib.sha256(
        f"{kind.library} {importlib.metadata.version(kind.library)} ".encode()
        + model_bytes
    )
    model = spark.sparkContext.broadcast(model_bytes)
    digest_udf = make_text_udf(spark, partial(_content_digests, kind, model), "binary")
    count_udf = make_text_udf(spark, partial(_token_counts, kind, model), "long")

    def read_cached_counts() -> DataFrame:
        return cache.read().filter(
            col("tokenizer_digest") == tokenizer_hash.hexdigest()
        )

    with scratch_tables(spark, "token-counts") as materializer:
        texts = docs.select(
            as_nullable_key(document_key()).alias("key"), text_bytes().alias("text")
        )
        n_bytes = length("text").cast("long").alias("n_bytes")
        digests = materializer(
            texts.select("key", n_bytes, digest_udf("text").alias("content_digest"))
        )
        # Pick one representative document per digest to avoid shuffling many duplicate texts into one task.
        representatives = digests.groupBy("content_digest").agg(
            F.min("key").alias("key")
        )
        cache_misses = materializer(
            representatives.join(read_cached_counts(), "content_digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            cache.append(
                texts.join(cache_misses, "key")
                .dropDuplicates(["key"])
                .withColumns(
                    {
                        "tokenizer_digest": lit(tokenizer_hash.hexdigest()),
                        "n_tokens": count_udf("text"),
                    }
                )
                .drop("key", "text")
            )
        counts = materialize(
            propagate_to_duplicates(
                digests, read_cached_counts().drop("tokenizer_digest"), "content_digest"
            )
        )

    joined, result_col = join_results(
        docs,
        document_key(),
        counts.withColumn("over_limit", col("n_tokens") > max_tokens),
    )
    return with_fields(joined, col(result_col)).drop(result_col)


def _content_digests(kind: type, model: Broadcast, texts: list[bytes]) -> list[bytes]:
    counter = loaded(kind, model.value)
    return [
        hashlib.sha256(
            counter.normalised(text.decode(errors="replace")).encode()
        ).digest()
        for text in texts
    ]


def _token_counts(kind: type, model: Broadcast, texts: list[bytes]) -> list[int]:
    counter = loaded(kind, model.value)
    return [counter.count(text.decode(errors="replace")) for text in texts]
