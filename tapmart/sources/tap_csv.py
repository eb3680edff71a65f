"""Read CSV tap files whose headers differ from file to file.

Spark's CSV reader applies one schema to all files by position. Here the files are scanned as splittable text and
each line is joined to its file's header, so one plan resolves columns by name across any number of schemas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from tapmart.functions.expressions import exprs, literal
from tapmart.operators.lookup import lookup_join
from tapmart.operators.ordered import with_range_bucket
from tapmart.runtime import materialize
from tapmart.sources.inputs import read_files
from tapmart.sources.locations import Location
from tapmart.sources.schemas import SOURCE_FIELDS

# Valid input format for each type. Spark's casts alone would also accept padding, "NaN" and dates without a time.
_VALUE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

_SOURCE_FILE_COLUMN = "origin_file"
# Spark skips directories that begin with an underscore when listing files.
_RESTORED_NAMES = "_restored/names"


def scan_csv(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str] = SOURCE_FIELDS,
    only: list[str] | None = None,
) -> DataFrame:
    """Parse the CSV files under ``path``, or just those in ``only``, using ``fields`` as the schema.

    Header names match ignoring case and underscores; extra columns are ignored and missing ones are null.
    Lines end in LF or CRLF; any other carriage return is treated as data.

    The result has one row per header and non-empty line. Sort by ``file_order`` to recover the source order.
    ``status`` is ``good``, ``bad`` or, for a file's first line, ``header``. Bad lines and headers retain their
    ``line_text``. Bad lines also have a ``reason``, and headers list their missing fields in ``absent``.
    """
    lines = read_files(
        spark, only or path, "text", recursiveFileLookup=True, lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS ordinal",
        r"if(endswith(value, '\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value) AS line_text",
    )
    headers = materialize(
        _parse_file_headers(lines, list(fields), Location(spark, path))
    )
    raw_columns = (
        f"get(tokens, positions[{index}]) AS text_{name}"
        for index, name in enumerate(fields)
    )
    typed_columns = (
        f"{_safe_cast_sql(f'text_{name}', data_type)} AS {name}"
        for name, data_type in fields.items()
    )
    return (
        lookup_join(lines, headers, "path")
        .filter("line_text <> '' OR ordinal = header_ordinal")
        .selectExpr(
            "file_name",
            "struct(restored_name, path, split_start, ordinal) AS file_order",
            "line_text",
            "ordinal = header_ordinal AS is_header",
            "if(ordinal = header_ordinal, absent, NULL) AS absent",
            "line_text = header AS repeats_header",
            "width",
            "positions",
            # Nulling empty fields here, not once per column, keeps the generated code small enough for the JIT.
            f"transform({_split_fields_sql('line_text')}, field -> if(field = '', NULL, field)) AS tokens",
        )
        .selectExpr("*", *raw_columns)
        .selectExpr("*", *typed_columns)
        .selectExpr("*", f"{_rejection_reason_sql(fields)} AS reason")
        .selectExpr(
            "file_name",
            *fields,
            "file_order",
            "if(is_header OR reason IS NOT NULL, line_text, NULL) AS line_text",
            "absent",
            "reason",
            "CASE WHEN is_header THEN 'header' WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS status",
        )
    )


def stream_csv_files(
    spark: SparkSession, path: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream one row per new CSV file under ``path``. Spark skips zero-byte files.

    ``files`` is a glob to pass to :func:`scan_csv`, which reads the content in splits. The glob matches all parts
    of a restored file, so they are processed together even if discovered in different micro-batches.
    """
    listing = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(
        str(path),
        "binaryFile",
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_trigger,
    )
    escaped = regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0")
    return listing.select(
        regexp_replace(escaped, f"(/{_SOURCE_FILE_COLUMN}=[0-9a-f]+-).*", "$1*").alias(
            "files"
        )
    ).distinct()


def _parse_file_headers(
    lines: DataFrame, names: Sequence[str], location: Location
) -> DataFrame:
    """Return each file's header, field count, and the position of each declared field (-1 if missing)."""
    header_aggs = exprs(
        "min_by(line_text, ordinal) AS header", "min(ordinal) AS header_ordinal"
    )
    headers = lines.filter("split_start = 0").groupBy("path").agg(*header_aggs)
    if location.exists(_RESTORED_NAMES):
        reader = lines.sparkSession.read.schema("origin string, restored_name string")
        headers = headers.selectExpr(
            "*",
            f"regexp_extract(path, '/{_SOURCE_FILE_COLUMN}=([0-9a-f]+)-', 1) AS origin",
        )
        headers = headers.join(
            reader.parquet(f"{location.path}/{_RESTORED_NAMES}"), "origin", "left"
        )
    else:
        headers = headers.selectExpr("*", "string(NULL) AS restored_name")
    base_name = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    return (
        headers.selectExpr(
            "*", f"{_split_fields_sql(_normalize_name_sql('header'))} AS names"
        )
        .selectExpr(
            "path",
            "restored_name",
            f"coalesce(restored_name, {base_name}) AS file_name",
            "header",
            "header_ordinal",
            "array_size(names) AS width",
            f"transform({_normalized_names_array_sql(names)}, name -> int(array_position(names, name)) - 1) AS positions",
        )
        .selectExpr(
            "*",
            f"filter(array({', '.join(map(literal, names))}), (_, n) -> nvl(positions[n], -1) < 0) absent",
        )
    )


def _split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or yields null if its quoting is malformed.

    Most lines contain no quotes and skip the regex.
    """
    line_pattern = literal(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    raw_fields = (
        f"regexp_extract_all({line} || ',', {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN ({line} || ',') RLIKE {line_pattern} THEN transform({raw_fields}, f -> {unquoted}) END"""


def _safe_cast_sql(column: str, data_type: str) -> str:
    if data_type == "string":
        return column
    anchored_pattern = literal(rf"\A{_VALUE_PATTERNS[data_type]}\z")
    return f"CASE WHEN {column} RLIKE {anchored_pattern} THEN try_cast({column} AS {data_type}) END"


def _rejection_reason_sql(fields: Mapping[str, str]) -> str:
    cast_failure_cases = " ".join(
        f"WHEN {name} IS NULL AND text_{name} IS NOT NULL THEN {_duplicate_header_or_reason_sql(f'unreadable {name}')}"
        for name, data_type in fields.items()
        if data_type != "string"
    )
    return f"""CASE WHEN is_header THEN NULL
                    WHEN tokens IS NULL THEN {_duplicate_header_or_reason_sql('broken quoting')}
                    WHEN NOT array_size(tokens) <=> width THEN 'wrong field count' {cast_failure_cases} END"""


def _duplicate_header_or_reason_sql(reason: str) -> str:
    """Build SQL that reports an invalid line as a repeated header if it is one, and with ``reason`` otherwise.

    Repeating the header does not by itself make a line invalid.
    """
    return f"if(repeats_header, 'repeated header', {literal(reason)})"


def _normalize_name_sql(column: str) -> str:
    return f"replace(lower({column}), '_')"


def _normalized_names_array_sql(names: Sequence[str]) -> str:
    return (
        f"array({', '.join(literal(name.lower().replace('_', '')) for name in names)})"
    )


def _archived_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        *exprs(
            "min(line_id) AS header_id",
            "max(line_id) AS last_id",
            "min_by(line_text, line_id) AS header",
            "count_if(line_text <> '') AS filled_lines",
        )
    )


def detect_header_drift(
    lines: DataFrame, expected_columns: Sequence[str] = tuple(SOURCE_FIELDS)
) -> DataFrame:
    """Compare each archived file's header with the expected columns to detect schema drift before loading.

    ``lines`` has ``file_name``, ``line_id`` and ``line_text``; the line with a file's lowest ID is its header.
    """
    expected_sql = _normalized_names_array_sql(expected_columns)
    return (
        _archived_headers(lines)
        .selectExpr("*", f"split({_normalize_name_sql('header')}, ',') AS names")
        .selectExpr(
            "file_name",
            "size(names) AS column_count",
            f"size(array_except({expected_sql}, names)) AS missing_count",
            f"size(filter(names, name -> NOT array_contains({expected_sql}, name))) AS extra_count",
            "missing_count = 0 AND extra_count = 0 AS same_set",
            f"names = {expected_sql} AS same_order",
            "filled_lines - int(header <> '') AS data_lines",
        )
    )


def restore_csv_files(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines (``file_name``, ``line_id``, ``line_text``) back out as CSV files with headers.

    Large files are split into consecutive parts that each repeat the header, so no single task writes a whole
    large file. Directories are named by file name hash; a lookup table lets :func:`scan_csv` report original names.
    """
    bucketed = with_range_bucket(lines, "file_name", "line_id")
    first_lines = materialize(
        bucketed.groupBy("file_name", "piece").agg(
            *exprs("min(struct(line_id, line_text)) AS head")
        )
    )
    repeated_headers = (
        first_lines.selectExpr("*", "min(head) OVER (PARTITION BY file_name) AS header")
        .filter("head.line_id > header.line_id")
        .select("header.*", "file_name", "piece")
    )
    (
        bucketed.unionByName(repeated_headers)
        .selectExpr(
            f"sha2(file_name, 256) || '-' || lpad(piece, 5, '0') AS {_SOURCE_FILE_COLUMN}",
            "line_id",
            "line_text",
        )
        .repartition(_SOURCE_FILE_COLUMN)
        .sortWithinPartitions(_SOURCE_FILE_COLUMN, "line_id")
        .drop("line_id")
        .write.partitionBy(_SOURCE_FILE_COLUMN)
        # Use CRLF so that a trailing carriage return in the data is preserved on read.
        .text(output_dir, lineSep="\r\n")
    )
    name_lookup = first_lines.selectExpr(
        "sha2(file_name, 256) AS origin", "file_name AS restored_name"
    ).distinct()
    name_lookup.write.parquet(f"{output_dir}/{_RESTORED_NAMES}")
