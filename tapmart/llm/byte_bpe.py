"""Shuffle-free byte-level BPE encoding and decoding using a rank file.

Text is pre-tokenized into pieces with a regex, and :mod:`tapmart.llm.merge_trees` applies the BPE merges to each piece.
Natural text is repetitive, so each batch is first split into roughly word-sized *runs*, which are deduplicated. Each
worker keeps a bounded cache of encoded runs, and only splits and merges on a cache miss.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from tapmart.llm.corpus import text_bytes, with_fields
from tapmart.llm.hashing import WHITESPACE
from tapmart.llm.merge_trees import PairMerger
from tapmart.llm.tokenizer_files import loaded, read_tokenizer_file
from tapmart.llm.workers import pack_rows, prepare_workers, make_text_udf, unpack_rows

# Pre-tokenization regex of the 50,000-token byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and numbers added after Unicode 16.0, the version tiktoken uses for splitting.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_REGEX = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    + "]"
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

_IS_ASCII_SPACE = np.isin(np.arange(256), list(WHITESPACE))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_PREFIX = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

_CHUNK_BYTES = 2**21
_MAX_CACHE_BYTES = 96 * 2**20
_ENTRY_OVERHEAD_BYTES = 140


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize the ``text`` column, adding ``token_ids`` and ``n_tokens``.

    Each line of the file at ``ranks_path`` holds a base64 token and its rank. Special-token strings are encoded as
    ordinary text. Letters and numbers are classified per Unicode 16.0; newer characters are treated as symbols.

    Null and empty texts produce no tokens, and invalid UTF-8 is decoded to replacement characters. Texts are never
    truncated. Rows are processed independently and all are returned regardless of id. Empty input gives empty output.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(ranks_path))
    return_schema = "token_ids array<int>, n_tokens long"
    encode_udf = make_text_udf(
        docs.sparkSession, partial(_encode_chunk, ranks), return_schema, _CHUNK_BYTES
    )
    return with_fields(docs, encode_udf(text_bytes()))


def decode_tokens(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is binary because the ids may end mid-character.

    An empty array decodes to empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """
    return with_fields(
        df,
        struct(
            decoded_bytes(df.sparkSession, "token_ids", ranks_path).alias("decoded")
        ),
    )


def decoded_bytes(spark: SparkSession, token_ids: str, ranks_path: str) -> Column:
    """Return the expression for the column added by :func:`decode_tokens`."""
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(read_tokenizer_file(ranks_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        vocabulary = loaded(_tokens_by_id, ranks.value)
        ids, offsets = _flatten_token_ids(id_lists)
        tokens = vocabulary.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    return arrow_udf(decode, "binary")(token_ids)


def ids_digest(spark: SparkSession, token_ids: str) -> Column:
    """Return the SHA-256 hex digest of the ids packed as little-endian 32-bit integers, as in training files."""
    prepare_workers(spark)

    def digest(id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten_token_ids(id_lists)
        packed = ids.astype("<u4")
        digests = [
            hashlib.sha256(packed[start:end]).hexdigest()
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        return pa.array(digests, pa.string())

    return arrow_udf(digest, "string")(token_ids)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in filter(None, map(bytes.split, content.splitlines()))
    }


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize ``text`` with the split pattern. The pieces concatenate back to the original text."""
    if text.isascii() or not _POST_UNICODE_16_REGEX.search(text):
        return _SPLIT_REGEX.findall(text)
    return [
        text[match.start() : match.end()]
        for match in _SPLIT_REGEX.finditer(_POST_UNICODE_16_REGEX.sub("?", text))
    ]


class _Encoder:
    """Encodes runs of text. A single-piece run has the same ids as its piece, so runs and pieces share one cache."""

    def __init__(self, content: bytes) -> None:
        self._merger = PairMerger(parse_ranks(content))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, runs: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each of the given distinct runs."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            active_entries = {
                run: self._known[run] for run in filter(self._known.__contains__, runs)
            }
            self._known, self._known_bytes = {}, 0
            self._remember(active_entries)
        is_cached = self._known.__contains__
        get_cached_ids = self._known.__getitem__
        pieces, pieces_by_run = set(), {}
        for run in itertools.filterfalse(is_cached, runs):
            text = run.decode(errors="replace")
            if text.removeprefix(" ").isalpha():
                pieces.add(run)
            else:
                pieces_by_run[run] = tuple(map(str.encode, split_pieces(text)))
                pieces.update(itertools.filterfalse(is_cached, pieces_by_run[run]))
        self._remember(self._merger.encode(pieces))
        self._remember(
            {
                run: b"".join(map(get_cached_ids, run_pieces))
                for run, run_pieces in pieces_by_run.items()
            }
        )
        return list(map(get_cached_ids, runs))

    def _remember(self, entries: dict[bytes, bytes]) -> None:
        self._known.update(entries)
        self._known_bytes += sum(
            map(len, [*entries, *entries.values()])
        ) + _ENTRY_OVERHEAD_BYTES * len(entries)


def _find_run_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return run boundary offsets: text boundaries, spaces after non-whitespace, and commas or periods after a-z.

    The split pattern never matches across or looks past these boundaries, so each run can be split independently.
    """
    space_offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
    last = data[space_offsets - 1]
    second_last = data[space_offsets - 2]
    may_follow_whitespace = _IS_ASCII_SPACE[last] | (
        (last >= 0x80) & _IS_MULTIBYTE_SPACE_PREFIX[second_last]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    is_boundary[1:-1] = (
        (prev >= ord("a"))
        & (prev <= ord("z"))
        & ((curr == ord(",")) | (curr == ord(".")))
    )
    is_boundary[space_offsets[~may_follow_whitespace]] = is_boundary[text_offsets] = (
        True
    )
    return np.flatnonzero(is_boundary)


def _encode_chunk(ranks: Broadcast, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    run_offsets = _find_run_boundaries(data, text_offsets)
    runs = pack_rows(data, run_offsets).dictionary_encode()
    encoded = pa.array(
        loaded(_Encoder, ranks.value).encode(runs.dictionary.to_numpy(False).tolist()),
        pa.binary(),
    )
    encoded_by_text = pa.ListArray.from_arrays(
        np.searchsorted(run_offsets, text_offsets), encoded.take(runs.indices)
    )
    ids, offsets = unpack_rows(pc.binary_join(encoded_by_text, b""), "<i4")
    return pa.ListArray.from_arrays(offsets, ids), np.diff(offsets)


def _tokens_by_id(content: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _flatten_token_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids, with nulls replaced by -1, and the list offsets."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(-1).to_numpy(), np.append(
        0, np.cumsum(lengths)
    ).astype(np.int32)
