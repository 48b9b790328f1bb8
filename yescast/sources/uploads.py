"""Read and parse uploaded channel lists: delimited UTF-8 files, each with its own header.

File format: one leading byte-order mark is stripped. CRLF and CR are normalized to LF and every '=' to ',', even
inside quotes. A field that starts with a quote extends to its closing quote and may contain commas, newlines and
doubled quotes; text after the closing quote is appended to the field. Other quotes and backslashes are literal.
Blank lines are skipped, and short records are treated as missing their trailing fields.

Spark's CSV reader expects the same header in all files and cannot report why a file is invalid, so files are
parsed with built-in string functions. This requires neither a shuffle nor a Python UDF.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.runtime import create_local_df
from yescast.sources.files import SharedPath

KEY_FIELD = "channel_id"
STATUS_OK = "ok"

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_NEXT_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_upload_files(
    spark: SparkSession, folder: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of raw list files into the ``list_uploads`` schema, as a stream if ``files_per_batch`` is set.

    The upload ID is a hash of the file name. A batch read includes every file; a streaming read omits empty and
    hidden files (see ``read_skipped_files``).
    """
    if files_per_batch:
        return _read_visible_files(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
        )
    file_names = SharedPath(spark, folder).all_names()
    visible_df = _read_visible_files(spark.read, folder)
    return visible_df.union(_read_unseen_files(visible_df, file_names, folder))


def read_skipped_files(
    spark: SparkSession, folder: str, processed_df: DataFrame
) -> DataFrame:
    """Read the files that Spark's reader skips, excluding any whose file_name is in ``processed_df``.

    Spark skips empty files and hidden files, such as those whose names start with '_' or '.'.
    """
    # List the folder first so that a file arriving between the two listings is not mistaken for a skipped file.
    file_names = SharedPath(spark, folder).all_names()
    seen_df = (
        _read_visible_files(spark.read, folder)
        .select("file_name")
        .union(processed_df.select("file_name"))
    )
    return _read_unseen_files(seen_df, file_names, folder)


def _read_visible_files(reader, folder: str) -> DataFrame:
    files_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    return _to_upload_schema(
        files_df.withColumn("file_name", F.substring_index("path", "/", -1))
    )


def _read_unseen_files(
    seen_df: DataFrame, file_names: list[str], folder: str
) -> DataFrame:
    """Read the files in ``file_names`` that are not in ``seen_df``. The reads run on the executors."""
    spark = seen_df.sparkSession
    location = SharedPath(spark, folder).mounted() or folder

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fs, root = pyarrow.fs.FileSystem.from_uri(location)
            for entry in fs.get_file_info(
                [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            ):
                if entry.is_file:
                    with fs.open_input_file(entry.path) as file:
                        row = {
                            "file_name": entry.base_name,
                            "modificationTime": entry.mtime,
                            "content": file.read(),
                        }
                    yield pa.RecordBatch.from_pylist([row])

    unseen_df = create_local_df(spark, zip(file_names), "file_name string").join(
        seen_df, "file_name", "left_anti"
    )
    return _to_upload_schema(
        unseen_df.mapInArrow(
            read_files, "file_name string, modificationTime timestamp, content binary"
        )
    )


def _to_upload_schema(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.shiftrightunsigned(F.xxhash64("file_name"), 1).alias("upload_id"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("uploaded_at"),
        "file_name",
        F.col("content").alias("file_bytes"),
    )


def parse_csv(uploads_df: DataFrame) -> DataFrame:
    """Parse ``file_bytes`` and replace it with ``verdict``, ``header`` and ``records`` columns.

    ``verdict`` is 'ok' or the first validation error that prevents scoring, in which case ``records`` is null.
    """
    passthrough_cols = [name for name in uploads_df.columns if name != "file_bytes"]
    text = F.col("text")
    lines = F.col("lines")
    table = F.col("table")
    header = F.get(table, 0)
    parse_status = (
        F.when(F.col("file_bytes").isNull(), "no_file")
        .when(text.isNull(), "not_utf8")
        # Matching stops at an unclosed quote, which leaves the joined lines shorter than the text.
        .when(
            F.octet_length(F.array_join(lines, "\n")) < F.octet_length(text),
            "open_quote",
        )
        .when(header.isNull(), "empty")
        .when(~F.array_contains(header, KEY_FIELD), "no_channel_id")
        .when(
            F.exists(table, lambda record: F.size(record) > F.size(header)),
            "too_many_fields",
        )
        .otherwise(STATUS_OK)
    )
    records = F.when(F.col("verdict") == STATUS_OK, F.slice(table, 2, F.size(table)))
    return (
        uploads_df.withColumn("text", _decode(F.col("file_bytes")))
        .withColumn("lines", _split_records(text))
        .withColumn(
            "table",
            F.transform(
                F.filter(lines, lambda line: F.btrim(line, F.lit(" \t")) != ""),
                _split_fields,
            ),
        )
        .withColumn("verdict", parse_status)
        # The generator blocks predicate pushdown, which would reparse the file for each downstream filter.
        .select(
            *passthrough_cols,
            F.inline(
                F.array(
                    F.struct(
                        "verdict", header.alias("header"), records.alias("records")
                    )
                )
            ),
        )
    )


def field_values(field_name: str) -> Column:
    """Return each parsed record's value for the first header field named ``field_name``, or null where empty."""
    field_index = F.array_position("header", field_name).cast("int") - 1
    return F.transform(
        "records", lambda record: _empty_to_null(F.get(record, field_index))
    )


def explode_records(parsed_df: DataFrame, *field_names: str) -> DataFrame:
    """Return one row per data record with ``upload_id`` and the given fields, resolved from each file's header."""
    field_indices = [
        (F.array_position("header", name).cast("int") - 1).alias(name)
        for name in field_names
    ]
    records_df = parsed_df.select(
        "upload_id", "records", F.struct(*field_indices).alias("places")
    ).select("upload_id", "places", F.explode("records").alias("record"))
    values = [
        _empty_to_null(F.get("record", F.col("places")[name])).alias(name)
        for name in field_names
    ]
    return records_df.select("upload_id", *values)


def explode_fields(parsed_df: DataFrame) -> DataFrame:
    """Return one row per data record and header column, both numbered from 1."""
    return (
        parsed_df.select(
            "upload_id", "header", F.posexplode("records").alias("record_at", "record")
        )
        .select(
            "upload_id",
            "record_at",
            "record",
            F.posexplode("header").alias("column_at", "column_name"),
        )
        .select(
            "upload_id",
            (F.col("record_at").cast("bigint") + 1).alias("record_no"),
            (F.col("column_at") + 1).alias("column_no"),
            "column_name",
            _empty_to_null(F.get("record", F.col("column_at"))).alias("field_value"),
        )
    )


def _decode(file_bytes: Column) -> Column:
    start = F.when(
        F.startswith(file_bytes, F.lit(codecs.BOM_UTF8)), len(codecs.BOM_UTF8) + 1
    ).otherwise(1)
    text = F.try_validate_utf8(F.substr(file_bytes, start).cast("string"))
    for search, replacement in (("\r\n", "\n"), ("\r", "\n"), ("=", ",")):
        text = F.replace(text, F.lit(search), F.lit(replacement))
    return text


def _split_records(text: Column) -> Column:
    quote_aware = F.regexp_extract_all(
        F.concat(text, F.lit("\n")), F.lit(_NEXT_RECORD_PATTERN)
    )
    return F.when(text.contains('"'), quote_aware).otherwise(F.split(text, "\n"))


def _split_fields(line: Column) -> Column:
    quote_aware = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN)),
        _unquote,
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def _empty_to_null(value: Column) -> Column:
    return F.when(value != "", value)
