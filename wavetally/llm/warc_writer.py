"""Write pages as WARC archives, using revisit records for duplicate payloads and segmentation for large ones."""

from __future__ import annotations

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.llm.texts import iter_row_slices, whole_text
from wavetally.llm.warc_format import HTTP_HEAD, encode_chunks, encode_record
from wavetally.operators.combine import lookup_join
from wavetally.session import run_concurrently

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for pages without a URL, since records require a target URI.
NO_URL = "about:blank"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for WARC output. Each record holds at most one segment, which bounds the file size."""

    segment_bytes: int = 8 * 1024
    chunk_bytes: int = 4 * 1024
    records_per_file: int = 8 * 1024
    min_revisit_bytes: int = 0


def _record_id(key: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{segment_number}').urn}>"


def _encode_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    """Encode a page as either a revisit record or a response record followed by any continuation records."""
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or NO_URL, safe=string.punctuation),
    }
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _record_id(page["key"]),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"]:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield encode_record(fields | revisit_fields, HTTP_HEAD)
        return
    block = HTTP_HEAD + encode_chunks(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield encode_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > size else None}, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["key"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield encode_record(continuation_fields, block[start : start + size])


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Compress a record as a separate gzip member, omitting the trailing zero byte.

    Spark's text writer restores that byte as the line separator. A gzip member ends with the high byte of its
    uncompressed length, so only records of 16 MiB or more need an empty member appended to end in zero.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], layout: ArchiveLayout, date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_row_slices(batch["payload"]):
            records = (
                record
                for page in batch[rows].to_pylist()
                for record in _encode_page_records(page, layout, date)
            )
            yield pa.record_batch(
                {"member": pa.array(map(_gzip_without_last_byte, records), pa.binary())}
            )


def _with_revisit_keys(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``key`` and, for revisits, set ``original`` to the key of the referenced page."""
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        whole_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    captures = captures.withColumn(
        "key", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    duplicate_digests = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "key"))["key"].alias("original"),
            F.count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    is_revisit = F.col("original") != F.col("key")
    return lookup_join(
        captures, duplicate_digests, ["digest"], "n_pages", "left", sparse=True
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files to ``output_dir``, which must not exist.

    The payload is the UTF-8 HTML in a chunked HTTP response. Among pages with an identical payload of at least
    ``layout.min_revisit_bytes``, the one with the largest id is written as the response and the rest as revisits.
    Spark's built-in writer commits the files, so any storage backend works and task retries create no duplicates.

    Null HTML becomes an empty payload, a null URL becomes ``NO_URL``, and a null id is omitted and sorts first.
    Characters not allowed in a URI are percent-encoded. Duplicate rows produce identical records with the same id.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _with_revisit_keys(pages, layout.min_revisit_bytes)
    members = captures.mapInArrow(
        partial(_encode_gzip_members, layout=layout, date=date), "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.options(
        maxRecordsPerFile=layout.records_per_file, lineSep="\0", compression="none"
    ).text(output_dir)

    def rename_to_warc(path: str) -> None:
        filesystem.rename(spark, path, path.removesuffix(".txt") + ".warc.gz")

    run_concurrently(
        spark, rename_to_warc, filesystem.glob_paths(spark, output_dir, "part-*.txt")
    )
