"""Small test corpora with edge-case rows. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None, str | None]

# Column names that the operators use internally, plus some that require quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "findings",
    "findings_key",
    "place",
    "text_hash",
    "digest",
    "block",
    "host",
    "boilerplate",
    "measured",
    "rewritten",
    "replaced",
    "cell",
    "offset",
    "number",
    "copy",
    "count",
    "row",
    "a.b",
    "odd name",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghéß", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build (doc_id, text, source) rows covering nulls, repetition, duplicates, unusual whitespace and long texts."""
    rng = random.Random(1)
    article = "\n".join(generate_text(rng, 25) for _ in range(8))
    long_text = "\n".join(generate_text(rng, 6) for _ in range(6_000))
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "one two",
            "a b c d e",
            "A  b\tc\nd e",
            "É",
            "é",
        ),
        *(
            article,
            article,
            article.upper(),
            article.replace("\n", "\r\n\n"),
            f"{generate_text(rng, 9)}\n{article}",
        ),
        *(
            replace_random_words(rng, article, num_edits)
            for num_edits in (1, 2, 4, 5, 6, 7, 9, 30)
        ),
        *(
            long_text,
            replace_random_words(rng, long_text, 40),
            "x" * 30_000,
            "ab " * 3_000,
            "same\n" * 50,
        ),
        "no\u00a0break\u2003space\u0085next\x1cfield \x00nul 😀 漢字 it's <|endoftext|> <s> #*$%&|<> 12345",
    ]
    rows = [
        (3 * index - 5, text, rng.choice(["a", "b", None]))
        for index, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[12],
        rows[0],
        (None, article, "a"),
        (None, generate_text(rng, 40), None),
        (10, generate_text(rng, 30), "b"),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Document],
    conflicting_columns: Sequence[str] = (),
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    Adds ``PASSTHROUGH_COLUMNS`` and ``conflicting_columns``, each filled with its own name as a literal.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs_df.repartition(3).select(
        "*",
        *(
            lit(name).alias(name)
            for name in (*PASSTHROUGH_COLUMNS, *conflicting_columns)
        ),
    )


def texts_to_documents(*texts: str | None) -> list[Document]:
    """Convert texts to document rows with sequential IDs from 0 and a single source."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_documents(data_dir: str) -> list[Document]:
    return read_table_rows(data_dir, "documents", "doc_id", "text", "source")


def assert_results(
    actual: DataFrame, columns: str, expected: Iterable[Sequence]
) -> None:
    """Assert that the given columns match the expected rows and that any passthrough columns are unchanged."""
    assert len({name.lower() for name in actual.columns}) == len(actual.columns)
    rows = actual.collect()
    if "odd name" in actual.columns:
        assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    actual_rows = [
        _to_nested_tuples([row[name] for name in columns.split()]) for row in rows
    ]
    actual_rows, expected_rows = (
        sorted(side, key=repr)
        for side in (actual_rows, map(_to_nested_tuples, expected))
    )
    mismatches = [
        (str(actual_row)[:300], str(expected_row)[:300])
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if actual_row != expected_row
    ]
    assert (mismatches[:3], len(actual_rows)) == ([], len(expected_rows))


def _to_nested_tuples(value: object) -> object:
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )
