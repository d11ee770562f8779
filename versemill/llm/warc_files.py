"""Read and write WARC records (ISO 28500) on any filesystem that Spark supports."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from versemill.runtime import ship_package
from versemill.sources import files

# Each file is read in full by a single task, so files roll over at about this compressed size.
MAX_FILE_BYTES = 1 << 26

_BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23
_GZIP_FORMAT = 31
_GZIP_MAGIC = b"\x1f\x8b"
_CRLF = "\r\n"
# Maps column names to single-valued WARC headers.
_NAMED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NAMED_HEADERS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
    }
)


def record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null headers and adding ``Content-Length``."""
    block = block.cast("binary")
    headers = headers | {"Content-Length": F.length(block).cast("string")}
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    ]
    header_text = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *header_lines)
    blank_line = F.lit(2 * _CRLF.encode())
    return F.concat(header_text.cast("binary"), blank_line, block, blank_line)


def write_records(
    records: DataFrame, output_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Write the single binary column of ``records`` as ``.warc.gz`` files, with one gzip member per record.

    ``output_dir`` must not already exist. Files are written with Spark's text writer, whose commit protocol discards
    the output of failed task attempts.
    """
    spark = records.sparkSession
    ship_package(spark)
    blocks = records.mapInArrow(_compress_batches, "block binary").select(
        F.col("block").cast("string")
    )
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": max(max_file_bytes // _BLOCK_BYTES, 1),
    }
    blocks.write.options(**options).text(output_dir)
    for name in list(files.find(spark, f"{output_dir}/part-*.txt")):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ``*.warc*`` files at ``path`` into one row per record.

    ``payload`` is the raw content block after any HTTP headers. Its size and unprefixed base32 SHA-1 are computed
    rather than taken from the headers. A corrupt file yields the records parsed before the error, followed by one row
    of type ``unreadable`` with the error message as its payload.
    """
    ship_package(spark)
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path)
    )
    return archives.select("path", "content").mapInArrow(
        _parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress records into blocks of concatenated gzip members.

    Each block omits its trailing zero byte, which the text writer restores as the line separator.
    """

    def finalize_block(members: bytearray) -> pa.RecordBatch:
        # A gzip member ends with its uncompressed size, whose last byte is nonzero only at 16 MiB or more.
        # In that case, append an empty member so the block still ends with a zero byte.
        members += zlib.compress(b"", wbits=_GZIP_FORMAT) if members[-1] else b""
        return pa.record_batch({"block": [bytes(members[:-1])]})

    block = bytearray()
    for batch in batches:
        for content in batch.column(0):
            block += zlib.compress(content.as_buffer(), zlib.Z_BEST_SPEED, _GZIP_FORMAT)
            if len(block) >= _BLOCK_BYTES:
                yield finalize_block(block)
                block = bytearray()
    if block:
        yield finalize_block(block)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _parse_warc_file(content.as_py()):
                digest = base64.b32encode(hashlib.sha1(row["payload"]).digest())
                rows.append(
                    row
                    | {
                        "payload_bytes": len(row["payload"]),
                        "payload_digest": digest,
                        "archive": path,
                    }
                )
                buffered_bytes += len(row["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_warc_file(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("a record must start with its WARC version")
    except (ValueError, OverflowError, EOFError, OSError, zlib.error) as error:
        yield {"record_type": "unreadable", "payload": str(error).encode()}


def _parse_record(stream: io.BufferedIOBase) -> dict:
    headers, concurrent_to, name = {}, [], ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
            continue
        name, _, value = line.partition(":")
        name = name.lower()
        headers[name] = value.strip()
        if name == "warc-concurrent-to":
            concurrent_to.append(headers[name])

    content_length = int(headers.get("content-length", ""))
    if (
        not 0 <= content_length < 1 << 31
        or len(payload := stream.read(content_length)) < content_length
    ):
        raise ValueError("a block is shorter than its Content-Length")
    row = {column: headers.get(header) for column, header in _NAMED_HEADERS.items()}
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(2 * _CRLF.encode())
        row["http_headers"] = http_headers.decode(errors="replace")
    return row | {"concurrent_to": concurrent_to, "payload": payload}
