import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.helpers import (
    read_input_rows,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import queries, warc
from versemill.llm.warc_files import read_records

PAGES_SCHEMA = "page_id long, url string, html string"


def reference_captures(pages):
    responses = {}
    for page_id, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0] or 0), reverse=True
    ):
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", responses[payload])
            if payload in responses
            else ("response", None)
        )
        responses.setdefault(payload, page_id)
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_original_id


def raw_record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    links = "".join(
        f"warc-concurrent-to: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_archived_pages_matches_reference(spark, data_dir):
    assert_same_tuples(
        queries.archived_pages(spark, data_dir).collect(),
        reference_captures(read_input_rows(data_dir, "pages", "page_id", "html")),
    )


def test_archived_pages_handles_edge_cases(spark, tmp_path, as_if_large):
    # Synthetic pages that attempt WARC record and header injection.
    forged_record = raw_record("response", "forged", block=b"x").decode()
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a\r\nWARC-Type: x", forged_record),
        (4, "http://é", "é\0😀\r\n\r\n"),
    ]
    pages += [(n, f"http://copy/{n}", "same") for n in (-5, 2**40, 7, 7, None)]
    pages += [
        (7, "http://again", "other"),
        (None, "http://nobody", "alone"),
        (8, "http://large", "long " * 3_500_000),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        "text",
        "doc_id",
        "digest",
        "original_id",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_tuples(
        queries.archived_pages(spark, str(tmp_path)).collect(),
        reference_captures([(n, html) for n, _, html in pages]),
    )


def test_rows_with_duplicate_or_null_ids_produce_separate_captures(
    spark, tmp_path, as_if_large
):
    pages = [(9, "http://a", "same")] * 3 + [
        (9, "http://b", "same"),
        (1, "http://c", "same"),
    ]
    pages += [(None, f"http://nobody/{n}", None) for n in range(5_000)]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_tuples(
        queries.archived_pages(spark, str(tmp_path)).collect(),
        reference_captures([(n, html) for n, _, html in pages]),
    )


def test_archives_use_one_gzip_member_per_record_and_round_trip_payloads(
    spark, tmp_path
):
    pages = [(n, f"http://site/{n}", generate_text(120_000, n)) for n in range(5)]
    pages += [
        (5, "http://site/5", pages[0][2]),
        (6, "http://site/6", "tiny"),
        (7, "http://site/7", "tiny"),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1)
    folder = tmp_path / "archives"
    warc.archive_pages(pages_df, str(folder), min_revisit_bytes=5, max_file_bytes=1)
    members = []
    for path in (archives := list(folder.glob("*.warc.gz"))):
        remaining = path.read_bytes()
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(archives) > 1 and len(members) == 3 * len(pages)
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and len(block) - 4 == int(
            re.search(rb"Length: (\d+)", header)[1]
        )

    captures = warc.assemble_captures(read_records(spark, str(folder))).collect()
    assert_same_tuples(
        [(c.target_uri, c.payload.decode()) for c in captures],
        [(url, html * (n > 0)) for n, url, html in pages],
    )
    assert all(
        len(c.metadata) == 1
        and c.requests[0].http_headers == f"GET {c.target_uri} HTTP/1.1"
        for c in captures
    )
    assert all(
        c.response.declared_digest == f"sha1:{c.response.payload_digest}"
        for c in captures
        if c.payload
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.archive_pages(pages_df, str(folder))


def test_external_archive_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    content_type_header = "Content-Type:\r\n application/http; msgtype=response\r\n"
    first = raw_record("warcinfo", "info") + raw_record("request", "q1")
    first += raw_record("metadata", "m1", "q1", block=b"a: 1")
    first += raw_record("request", "orphan", "gone") + raw_record("response", "r3") * 2
    second = raw_record(
        "response",
        "r1",
        "q1",
        block=b"HTTP/1.1 200 OK\r\n\r\n\xff",
        more=content_type_header,
    )
    second += raw_record("revisit", "r2") + raw_record("request", "q2", "r2")
    second += raw_record("metadata", "m2", "q2", "r2") + raw_record(
        "metadata", "m3", "r2"
    )
    (tmp_path / "first.warc").write_bytes(first)
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(second))
    # Deliberately truncate the last record.
    (tmp_path / "damaged.warc").write_bytes(
        raw_record("response", "r4")
        + raw_record("response", "r5", block=b"x" * 50)[:-20]
    )
    records = read_records(spark, str(tmp_path))
    assert [
        row.archive.rpartition("/")[2]
        for row in records.filter("record_type = 'unreadable'").collect()
    ] == ["damaged.warc"]
    actual = [
        (
            row.capture_id,
            bytes(row.payload),
            *(record.record_id for record in row.requests + row.metadata),
        )
        for row in warc.assemble_captures(
            add_conflicting_columns(records, "capture_id", "other", "copy", "requests")
        ).collect()
    ]
    assert_same_tuples(
        actual,
        [
            ("<r1>", b"\xff", "<q1>", "<m1>"),
            ("<r2>", b"", "<q2>", "<m2>", "<m3>"),
            ("<r3>", b""),
            ("<r4>", b""),
        ],
    )


def test_duplicate_and_shared_records_do_not_cause_join_explosion(spark, tmp_path):
    record_ids = [f"r{n}" for n in range(20_000)]
    linked_records = raw_record("metadata", "crawl", *record_ids) + b"".join(
        raw_record("response", record_id) for record_id in record_ids
    )
    (tmp_path / "many.warc").write_bytes(
        linked_records
        + (raw_record("request", "q", "r0") + raw_record("response", "r0")) * 20_000
    )
    captures = warc.assemble_captures(read_records(spark, str(tmp_path)))
    size_counts = captures.groupBy(F.size("requests"), F.size("metadata")).count()
    assert_same_tuples(size_counts.collect(), [(1, 1, 1), (0, 1, len(record_ids) - 1)])


def test_archives_are_rescanned_only_when_payload_is_selected(spark, tmp_path, capsys):
    (tmp_path / "one.warc").write_bytes(raw_record("response", "r"))
    captures = warc.assemble_captures(read_records(spark, str(tmp_path)))
    for df, expect_rescan in (captures, True), (captures.drop("payload"), False):
        df.explain()
        assert ("binaryFile" in capsys.readouterr().out) == expect_rescan


def test_archived_pages_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
