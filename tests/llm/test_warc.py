"""Test WARC round trips and reading of synthetic archives, including deliberately corrupted ones."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.warc_format import decode_chunks
from wavetally.llm.warc_reader import build_catalogue, read_warc
from wavetally.llm.warc_writer import ArchiveLayout, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
HTTP_RESPONSE = (
    HTTP_HEADERS + b"4;x=y\r\nmade\r\nA\r\n up\r\n0\r\n\r\n\r\n0\r\nA: b\r\n\r\n"
)
PAYLOAD = b"made up\r\n0\r\n\r\n"


def make_warc_record(block, **fields):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_segment_records(record_id, total_length=len(HTTP_RESPONSE)):
    """Split ``HTTP_RESPONSE`` into 11 segments, enough to catch lexicographic sorting of segment numbers."""
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            HTTP_RESPONSE[:9], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        *(
            make_warc_record(
                HTTP_RESPONSE[9 * i : 9 * i + 9],
                Segment_Number=i + 1,
                **continuation_fields,
            )
            for i in range(1, 10)
        ),
        make_warc_record(
            HTTP_RESPONSE[90:],
            Segment_Number=11,
            Segment_Total_Length=total_length,
            **continuation_fields,
        ),
    ]


def reference_catalogue(pages):
    original_id_by_html = {}
    for page_id, html in pages:
        original_id_by_html[html or ""] = max(
            page_id, original_id_by_html.get(html or "", page_id)
        )
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = original_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference, None


def test_segments_are_reassembled_across_files_and_verified(spark, tmp_path):
    valid_segments = make_segment_records("sound")
    gap_segments = make_segment_records("gap")
    conflicting_segment = make_warc_record(
        b"other", Type="continuation", Segment_Origin_ID="conflict", Segment_Number=2
    )
    invalid_segments = [
        *gap_segments[:3],
        *gap_segments[4:],
        *make_segment_records("no_end")[:-1],
        *make_segment_records("no_start")[1:],
        *make_segment_records("total", 5),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *valid_segments[:3:-1],
                *invalid_segments,
                *make_segment_records("conflict"),
                conflicting_segment,
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[:6]))
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select(
            "record_id", "n_segments", "problem", "payload"
        ),
        [
            ("sound", 11, None, PAYLOAD),
            ("gap", 10, "missing_segments", None),
            ("no_end", 10, "missing_segments", None),
            ("no_start", 10, "missing_segments", None),
            ("total", 11, "wrong_total_length", None),
            ("conflict", 11, "conflicting_segments", None),
        ],
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    parts = [
        b"stray\r\nlines\r\n",
        make_warc_record(HTTP_RESPONSE[:-20], Type="response", Record_ID="chunks"),
        b"WARC/1.0\r\nWARC-Record-ID: length\r\nContent-Length: many\r\n\r\nlost\r\n\r\n",
        make_warc_record(
            HTTP_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(
            b"x", Type="continuation", Record_ID="orphan", Segment_Number=2
        ),
        make_warc_record(
            b"", Type="revisit", Record_ID="revisit", Refers_To="elsewhere"
        ),
        make_warc_record(b"note", Type="metadata", Record_ID="fine"),
        make_warc_record(HTTP_RESPONSE, Type="response", Record_ID="cut")[:-30],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(parts))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(parts[6].replace(b"fine", b"zipped")) + b"\x1f\x8b\x08"
    )
    entries = build_catalogue(read_warc(spark, str(tmp_path))).collect()
    assert {row.record_id or row.problem: row.problem for row in entries} == {
        "stray_bytes": "stray_bytes",
        "chunks": "broken_chunks",
        "length": "bad_content_length",
        "digest": "wrong_digest",
        "orphan": "segment_without_origin",
        "revisit": "missing_original",
        "fine": None,
        "cut": "cut_off",
        "zipped": None,
        "broken_gzip": "broken_gzip",
    }


@pytest.mark.parametrize(
    "body",
    [b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"x\r\n", b"ffffffffffffffff\r\nabc"],
)
def test_malformed_chunked_body_decodes_to_none(body):
    assert decode_chunks(body) is None


def test_round_trip_of_edge_case_pages(spark, tmp_path, nothing_is_small):
    warc_like_text = "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    pages = list(
        enumerate(
            [
                *(text for _, text in make_edge_case_rows()),
                warc_like_text,
                *["common"] * 600,
            ]
        )
    )
    input_df = make_documents_df(
        spark,
        [(page_id, f"http://example.org/{page_id}", html) for page_id, html in pages],
        PAGES_SCHEMA,
    )
    archive_dir = tmp_path / "archives"
    write_warc(
        with_conflicting_columns(input_df),
        str(archive_dir),
        ArchiveLayout(300, 70, 200),
    )
    captures_df = read_warc(spark, str(archive_dir))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
    assert_same_rows(
        build_catalogue(captures_df).select(*columns), reference_catalogue(pages)
    )
    for row in captures_df.filter("record_type = 'response'").collect():
        assert (row.url, row.http_status) == (f"http://example.org/{row.page_id}", 200)
        assert row.payload == (pages[row.page_id][1] or "").encode()

    archives = list(archive_dir.glob("*.warc.gz"))
    assert len(archives) > 8
    for archive in archives:
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )


def test_nulls_duplicate_rows_and_min_revisit_bytes(spark, tmp_path):
    rows = [
        (None, None, "long enough"),
        (1, "a b\r\né", "long enough"),
        (2, "", "no"),
        (3, "c", "no"),
        (3, "c", "no"),
    ]
    archive_dir = tmp_path / "archives"
    captured_at = datetime(2020, 6, 1, tzinfo=UTC)
    write_warc(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        ArchiveLayout(min_revisit_bytes=3),
        captured_at,
    )
    assert_same_rows(
        build_catalogue(read_warc(spark, str(archive_dir))).select(
            "page_id", "url", "record_type", "refers_to"
        ),
        [
            (None, "about:blank", "revisit", 1),
            (1, "a%20b%0D%0A%C3%A9", "response", None),
            (2, "about:blank", "response", None),
            (3, "c", "response", None),
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(archive.read_bytes())
        for archive in archive_dir.glob("*.warc.gz")
    )
    assert warc_bytes.count(b"WARC-Date: 2020-06-01T00:00:00Z\r\n") == len(rows)


def test_record_larger_than_16_mib(spark, tmp_path):
    pages_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 17000000) AS html"
    )
    write_warc(
        pages_df, str(tmp_path / "archives"), ArchiveLayout(segment_bytes=1 << 30)
    )
    catalogue_df = build_catalogue(read_warc(spark, str(tmp_path / "archives"))).select(
        "payload_bytes", "n_segments", "problem"
    )
    assert_same_rows(catalogue_df, [(17_000_000, 1, None)] * 2)


def test_empty_table(spark, tmp_path):
    write_warc(make_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert build_catalogue(read_warc(spark, str(tmp_path / "archives"))).isEmpty()


def test_report(spark, typical_dir):
    report_df = jobs.archive_pages(spark, typical_dir)
    pages = [
        (row["page_id"], row["html"]) for row in read_table_rows(typical_dir, "pages")
    ]
    assert_same_rows(report_df.drop("n_segments"), reference_catalogue(pages))
    assert not report_df.filter("n_segments > 1").isEmpty()
