"""Archive web pages as WARC transactions and assemble WARC records into one row per capture."""

import string
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.documents import (
    KEY_COLUMNS,
    document_key,
    has_unique_ids,
    join_sparse_annotations,
    text_or_empty,
)
from versemill.llm.warc_files import (
    MAX_FILE_BYTES,
    RECORD_SCHEMA,
    record,
    write_records,
)
from versemill.operators.joins import salted_lookup
from versemill.runtime import materialize_as_table

_BASE32 = string.ascii_uppercase + "234567"
_BASE32_DIGITS = string.digits + string.ascii_uppercase[:22]
# The standard WARC profile for a revisit whose payload is identical to that of an earlier response.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RESPONSE_FIELDS = (
    "record_type",
    "refers_to",
    "declared_digest",
    "http_headers",
    "payload_bytes",
    "payload_digest",
    "archive",
)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write a request, a response and a metadata record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id gets the response, and the others get a revisit record that refers
    to it. Request and metadata records reference their response or revisit in ``WARC-Concurrent-To``, and the metadata
    record contains the ``page-id``.

    A null id ranks lowest and is omitted from the metadata. A null URL is written as ``about:blank``, and spaces and
    control characters in a URL as ``%20``. Every row, including duplicates, becomes a capture with unique record ids.
    If rows with the same payload share the largest id, a hash of the URL breaks the tie. Other columns are ignored,
    and an empty DataFrame produces no records.
    """
    pages = _with_row_ids(
        pages.select(
            F.col("page_id").cast("long"), text_or_empty("html").alias("text"), "url"
        )
    )
    pages = join_sparse_annotations(pages, _find_revisits(pages, min_revisit_bytes))
    pages = pages.withColumns(
        {
            "digest": F.sha1("text"),
            "url": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        }
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_records(
        pages.select(F.explode(F.array(*_build_page_records(warc_date)))),
        output_dir,
        max_file_bytes,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_records`` into one nested row per response or revisit record.

    A capture has ``capture_id``, ``target_uri``, ``date``, its ``response``, arrays of its ``requests`` and
    ``metadata`` records (sorted by id, empty if there are none), and the response's ``payload``.
    ``WARC-Concurrent-To`` links are followed in both directions, across files and for up to two hops, for example when
    metadata references only the request. Records are deduplicated by id. Records with no id, or with no link to a
    response, are dropped.

    The joins exclude response payloads, which are re-read and joined last, and only if they are selected.
    """
    records = records.select(*RECORD_SCHEMA.names).filter(
        F.col("record_id").isNotNull()
    )
    is_capture = F.col("record_type").isin("response", "revisit")
    pruned = materialize_as_table(
        records.withColumn("payload", F.when(~is_capture, F.col("payload"))),
        "warc-records",
    )
    response = F.struct(*_RESPONSE_FIELDS).alias("response")

    def dedup_captures(df: DataFrame, value: Column, output_col: str) -> DataFrame:
        grouped = df.filter(is_capture).groupBy(F.col("record_id").alias("capture_id"))
        return grouped.agg(
            F.min_by(value, F.struct("target_uri", "date", response)).alias(output_col)
        )

    return (
        dedup_captures(pruned, F.struct("target_uri", "date", response), "capture")
        .join(_group_related_records(pruned, is_capture), "capture_id", "left")
        .join(
            dedup_captures(records, F.col("payload"), "payload"), "capture_id", "left"
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
        .select("capture_id", "capture.*", "requests", "metadata", "payload")
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the value of the first ``name: value`` line in a capture's metadata records, or null."""
    lines = F.array_join(metadata["content"], "\n")
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1), F.lit("")
    )


def with_originals(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the ``refers_to`` capture, or the row itself if that is null.

    The struct is null if the referenced capture is missing. The join is salted to handle skew, because any number of
    captures may refer to the same response.
    """
    captures = materialize_as_table(captures.drop("original"), "captures")
    originals = captures.select(
        F.col("capture_id").alias("original_id"), F.struct(*columns).alias("original")
    )
    original_id = F.coalesce("refers_to", "capture_id").alias("original_id")
    keyed_captures = captures.select(
        original_id, "capture_id", F.struct("*").alias("row")
    )
    return salted_lookup(
        keyed_captures, originals, ["original_id"], ["capture_id"]
    ).select("row.*", "original")


def _group_related_records(records: DataFrame, is_capture: Column) -> DataFrame:
    """Aggregate the request and metadata records within two hops of each ``capture_id``."""
    directed_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "record_id")).distinct()
    capture_ids = records.filter(is_capture).select("record_id")
    one_hop = links.join(capture_ids, "record_id", "left_semi").toDF(
        "capture_id", "other"
    )
    two_hop = one_hop.join(links.join(capture_ids, "record_id", "left_anti"), "other")
    reachable = two_hop.select("capture_id", "record_id").union(one_hop)

    def collect_type(record_type: str, *fields: Column | str) -> Column:
        return F.sort_array(
            F.collect_set(
                F.when(
                    F.col("record_type") == record_type, F.struct("record_id", *fields)
                )
            )
        )

    related_records = records.filter(
        F.col("record_type").isin("request", "metadata")
    ).join(reachable, "record_id")
    return related_records.groupBy("capture_id").agg(
        collect_type("request", "http_headers", "payload").alias("requests"),
        collect_type(
            "metadata",
            F.make_valid_utf8(F.col("payload").cast("string")).alias("content"),
        ).alias("metadata"),
    )


def _with_row_ids(pages: DataFrame) -> DataFrame:
    """Add a unique ``doc_id``, using ``page_id`` if it is a unique key and a generated id otherwise.

    Generated ids are materialized because a retried task might produce different values.
    """
    if has_unique_ids(pages, "page_id"):
        return pages.withColumn("doc_id", F.col("page_id"))
    return materialize_as_table(
        pages.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-pages"
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the key of each revisit, with the ``doc_id`` of the row it duplicates as ``original_id``."""
    rank = F.struct("page_id", F.xxhash64("url").alias("url_hash"), "doc_id").alias(
        "rank"
    )
    payloads = pages.filter(F.octet_length("text") >= min_revisit_bytes)
    payloads = materialize_as_table(
        payloads.select(
            *document_key(), rank, F.unhex(F.sha2("text", 256)).alias("payload")
        ),
        "payloads",
    )
    originals = payloads.groupBy("payload").agg(
        F.max("rank")["doc_id"].alias("original_id")
    )
    revisits = salted_lookup(payloads, originals, ["payload"], KEY_COLUMNS).filter(
        F.col("doc_id") != F.col("original_id")
    )
    return revisits.select(*KEY_COLUMNS, "original_id")


def _build_page_records(warc_date: str) -> list[Column]:
    """Build the request, response (or revisit) and metadata record expressions for a page."""
    uri = F.coalesce("url", F.lit("about:blank"))
    is_revisit = F.col("original_id").isNotNull()

    def build_record_id(role: str, id_col: str = "doc_id") -> Column:
        id_hash = F.md5(
            F.concat_ws(" ", F.lit(role), F.col(id_col).cast("string"), "digest")
        )
        return F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_headers(
        role: str, record_type: Column, content_type: str
    ) -> dict[str, Column]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(role),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": uri,
            "Content-Type": F.lit(content_type),
        }

    concurrent_to = {"WARC-Concurrent-To": build_record_id("response")}
    request_headers = (
        build_headers("request", F.lit("request"), "application/http;msgtype=request")
        | concurrent_to
    )
    metadata_headers = (
        build_headers("metadata", F.lit("metadata"), "application/warc-fields")
        | concurrent_to
    )
    response_type = F.when(is_revisit, "revisit").otherwise("response")
    response_headers = build_headers(
        "response", response_type, "application/http;msgtype=response"
    ) | {
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _hex_to_base32(F.col("digest"))
        ),
        "WARC-Profile": F.when(is_revisit, _SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, build_record_id("response", "original_id")
        ),
    }
    http_prefix = F.lit(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    body = F.when(is_revisit, "").otherwise(F.col("text"))
    page_id_line = F.coalesce(
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")),
        F.lit(""),
    )
    return [
        record(
            request_headers, F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n"))
        ),
        record(
            response_headers,
            F.concat(
                http_prefix,
                F.octet_length("text").cast("string"),
                F.lit("\r\n\r\n"),
                body,
            ),
        ),
        record(metadata_headers, page_id_line),
    ]


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _BASE32_DIGITS, _BASE32)
