"""Read plain or gzipped web archives in the WARC format (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Output columns mapped to the WARC header fields they are read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("record_number", pa.int32()),
        *((name, pa.string()) for name in _HEADER_FIELDS),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 * 2**20
_MAX_LINE_BYTES = 2**20

# One (path, byte stream) pair per file.
_Streams = Iterator[tuple[str, io.BufferedReader]]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` from any file system Arrow supports. See `parse_warc_records` for the schema.

    Tasks stream the files record by record, so an archive may be larger than an executor's memory.
    """
    file_paths = spark.read.format("binaryFile").load(path).select("path")
    return _parse_files(file_paths, _open_files_by_path)


def parse_warc_records(files: DataFrame) -> DataFrame:
    """Parse `files`, which has `path` and binary `content` columns, into one row per WARC record.

    `path` and the zero-based `record_number` locate a record. `record_id, record_type, url, captured_at, profile,
    truncated` come from its header and are null if missing or unparseable. An HTTP response is split into `status`,
    `headers` (ordered `name, value` pairs) and `payload` (the body); for other records, `payload` is the whole block.
    Parsing of a corrupt file stops with one row that has an `error` and no record data. Null and empty files yield
    no rows.
    """
    return _parse_files(files.select("path", "content"), _open_in_memory_files)


def _parse_files(
    files: DataFrame, open_streams: Callable[[pa.RecordBatch], _Streams]
) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_record_batches(chain.from_iterable(map(open_streams, batches)))

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.trim(name).alias("name"), F.btrim(value, F.lit(" \t")).alias("value")
        )

    unfolded = F.regexp_replace("http_head", r"\r?\n[ \t]+", " ")
    header_lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^:\r\n]+:[^\r\n]*)"))
    parsed_columns = {
        "captured_at": F.col("captured_at").try_cast("timestamp"),
        "status": F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast(
            "int"
        ),
        "headers": F.coalesce(F.transform(header_lines, parse_header), F.array()),
    }
    return (
        files.mapInArrow(parse_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumns(parsed_columns)
        .drop("http_head")
    )


def _open_in_memory_files(files: pa.RecordBatch) -> _Streams:
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        yield path, io.BufferedReader(io.BytesIO(content.as_py() or b""))


def _open_files_by_path(files: pa.RecordBatch) -> _Streams:
    for path in files["path"].to_pylist():
        filesystem, fs_path = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@"))
        )
        with filesystem.open_input_stream(fs_path, compression=None) as stream:
            yield path, io.BufferedReader(stream, _BATCH_BYTES)


def _read_record_batches(files: _Streams) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path, stream in files:
        for record_number, record in enumerate(_iter_records(stream)):
            rows.append(record | {"path": path, "record_number": record_number})
            size += len(record.get("payload", b"")) + 1024
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(raw: io.BufferedReader) -> Iterator[dict]:
    stream = gzip.open(raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("no WARC record starts here")
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _read_record(stream: BinaryIO) -> dict:
    header, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            header[name] = f"{header.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            header[name := name.lower()] = value.strip()
    if (
        not header.get("content-length", "").isdecimal()
        or (length := int(header["content-length"])) >= 2**31
    ):
        raise ValueError("the record has no usable Content-Length")
    if len(block := stream.read(length)) < length:
        raise ValueError("the file ends inside a record")
    record = {column: header.get(field) for column, field in _HEADER_FIELDS.items()}
    if record["record_type"] in ("response", "revisit") and block.startswith(b"HTTP/"):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        return record | {"http_head": head.decode("latin-1"), "payload": b"".join(body)}
    return record | {"payload": block}
