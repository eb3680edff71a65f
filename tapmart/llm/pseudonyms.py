"""Replace personal identifiers (PII) with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values get the same pseudonym across documents and runs,
and distinct values never collide, with no shuffle and no sensitive mapping table to secure.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, struct

from tapmart.llm.corpus import unused_column_name, text_bytes, with_fields
from tapmart.llm.feistel import KeyedCycle
from tapmart.llm.identifiers import KINDS, may_contain_identifier, find_replacements
from tapmart.llm.workers import make_text_udf

_MIN_KEY_BYTES = 16
_REWRITE_SCHEMA = (
    "text binary, spans array<struct<kind: string, start: long, end: long>>"
)


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Replace the identifiers in ``text`` with pseudonyms, and add ``n_replaced`` and ``spans``.

    Card and bank account numbers must pass their checksums, and dates, social security numbers and IP addresses
    must be valid; other matches are left unchanged. Phone numbers, email addresses and credentials are detected by
    pattern. Each pseudonym passes the same validation, differs from the original and has the same length, so a span's
    ``kind``, ``start`` and ``end`` (in code points, end-exclusive) apply to both the input and the output.

    Null text stays null, and text without identifiers is preserved byte for byte. Texts are never truncated. Rows are
    processed independently and all are returned regardless of id. Empty input produces empty output.
    """
    return _rewrite_identifiers(docs, key, kinds, step=1)


def restore_identifiers(
    docs: DataFrame, key: bytes, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Undo :func:`pseudonymise`, given the same key and kinds."""
    return _rewrite_identifiers(docs, key, kinds, step=-1)


def _rewrite_identifiers(
    docs: DataFrame, key: bytes, kinds: Sequence[str], step: int
) -> DataFrame:
    if len(key) < _MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {_MIN_KEY_BYTES} bytes.")
    if unknown_kinds := set(kinds).difference(KINDS):
        raise ValueError(f"Unknown kinds {sorted(unknown_kinds)}; choose from {KINDS}.")
    rewrite_udf = make_text_udf(
        docs.sparkSession,
        partial(_rewrite_texts, KeyedCycle(key, step), kinds),
        _REWRITE_SCHEMA,
    )
    result_col = unused_column_name(docs, "rewritten")
    text = col(result_col)["text"].cast("string")
    spans = col(result_col)["spans"]
    fields = struct(
        coalesce(text, col("text").cast("string")).alias("text"),
        size(spans).cast("long").alias("n_replaced"),
        spans.alias("spans"),
    )
    return with_fields(
        with_fields(docs, struct(rewrite_udf(text_bytes()).alias(result_col))), fields
    ).drop(result_col)


def _rewrite_texts(cycle: KeyedCycle, kinds: Sequence[str], texts: list[bytes]) -> zip:
    return zip(
        *(
            (
                _rewrite_text(cycle, kinds, text)
                if may_contain_identifier(text)
                else (None, [])
            )
            for text in texts
        )
    )


def _rewrite_text(
    cycle: KeyedCycle, kinds: Sequence[str], text: bytes
) -> tuple[bytes | None, list[tuple]]:
    """Return the rewritten text (None if unchanged) and the replaced spans. Identifiers never cross line breaks."""
    parts, spans, offset = [], [], 0
    for raw_line in text.splitlines(keepends=True):
        line = raw_line.decode(errors="surrogateescape")
        cursor = 0
        if may_contain_identifier(raw_line):
            for kind, start, replacement in find_replacements(line, kinds, cycle):
                parts += [line[cursor:start], replacement]
                cursor = start + len(replacement)
                spans.append((kind, offset + start, offset + cursor))
        parts.append(line[cursor:])
        offset += len(line)
    return "".join(parts).encode(errors="surrogateescape") if spans else None, spans
