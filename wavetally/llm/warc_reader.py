"""Read WARC archives, reassembling segmented records even when they span multiple files.

Unsegmented records are decoded by the task that reads their archive. Only segments are shuffled: they are grouped by
origin record id, sorted by segment number, and validated against the total length declared in the last segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavetally.llm.frames import join_salted
from wavetally.llm.warc_format import (
    WarcRecord,
    base32_sha1,
    decode_response,
    read_records,
)
from wavetally.sinks.warehouse import materialise

CAPTURE_SCHEMA = (
    "archive string, record_id string, record_type string, page_id bigint, url string, refers_to_record string, "
    "n_segments int, http_status int, problem string, payload_digest string, payload binary"
)

_SEGMENT_SCHEMA = "origin string, number bigint, archive string, fields array<struct<name:string,value:string>>, block binary"

_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 512
_BASE32_SHA1_LENGTH = 32


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, bounding output batches by the byte size of each tuple's last field."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                for output_row in func(row.as_py()):
                    buffer.append(output_row)
                    buffer_bytes += _ROW_BYTES + len(output_row[-1] or b"")
                    if buffer_bytes >= _BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffer_bytes = [], 0
        yield to_record_batch(buffer)

    return df.mapInArrow(process_batches, schema)


def _segment_origin_id(record: WarcRecord) -> str | None:
    """Return the origin record id if ``record`` is a valid segment, otherwise None."""
    segment_number = record.integer("warc-segment-number")
    if record.problem or segment_number is None:
        return None
    return (
        record.fields.get(
            "warc-record-id" if segment_number == 1 else "warc-segment-origin-id"
        )
        or None
    )


def _to_capture_row(archive: str, record: WarcRecord, n_segments: int = 1) -> tuple:
    """Convert an unsegmented or reassembled record to a ``CAPTURE_SCHEMA`` row."""
    fields, problem = record.fields, record.problem
    record_type = fields.get("warc-type")
    status = None
    payload = None
    digest = None
    if not problem and record_type == "continuation":
        problem = "segment_without_origin"
    elif not problem and record_type != "revisit":
        status, payload = (
            decode_response(record.block)
            if record_type == "response"
            else (None, record.block)
        )
        problem, digest = (
            ("broken_chunks", None) if payload is None else (None, base32_sha1(payload))
        )
        algorithm, _, expected = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        can_verify = (
            record_type in ("response", "resource")
            and algorithm == "SHA1"
            and len(expected) == _BASE32_SHA1_LENGTH
        )
        if digest and can_verify and expected != digest:
            problem = "wrong_digest"
    metadata = (
        fields.get("warc-record-id"),
        record_type,
        record.integer("page-id"),
        fields.get("warc-target-uri"),
    )
    return (
        archive,
        *metadata,
        fields.get("warc-refers-to"),
        n_segments,
        status,
        problem,
        digest,
        payload,
    )


def _read_unsegmented_captures(file: dict) -> Iterator[tuple]:
    return (
        _to_capture_row(file["path"], record)
        for record in read_records(file["content"])
        if not _segment_origin_id(record)
    )


def _read_segments(file: dict) -> Iterator[tuple]:
    for record in read_records(file["content"]):
        if origin_id := _segment_origin_id(record):
            yield origin_id, record.integer("warc-segment-number"), file["path"], [
                *record.fields.items()
            ], record.block


def _reassemble_segments(group: dict) -> Iterator[tuple]:
    """Reassemble the sorted segments of one origin record into a single capture row."""
    segments, problem = {}, None
    for segment in group["segments"]:
        record = WarcRecord(
            {field["name"]: field["value"] for field in segment["fields"]},
            segment["block"],
        )
        if segments.setdefault(segment["number"], record).block != record.block:
            problem = "conflicting_segments"
    block = b"".join(record.block for record in segments.values())
    total_length = segments[max(segments)].integer("warc-segment-total-length")
    if total_length is None or list(segments) != list(range(1, len(segments) + 1)):
        problem = "missing_segments"
    elif total_length != len(block):
        problem = problem or "wrong_total_length"
    fields = (
        segments[1].fields if 1 in segments else {"warc-record-id": group["origin"]}
    )
    yield _to_capture_row(
        group["archive"], WarcRecord(fields, block, problem), len(segments)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` (a directory or glob) into one ``CAPTURE_SCHEMA`` row per record.

    ``payload`` is the transfer-decoded body for responses, null for revisits, and the raw block for other records.
    Corruption is reported in ``problem`` instead of failing the job. Truncation, missing or conflicting segments, a
    total length mismatch or malformed chunks result in a null payload. Records with ``wrong_digest`` keep theirs.

    Duplicate segments are deduplicated; duplicate unsegmented records are preserved.
    Each task holds one compressed archive in memory at a time, and each archive must be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    groups = (
        _flat_map_rows(files, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            F.min(F.struct("number", "archive"))["archive"].alias("archive"),
            F.sort_array(F.collect_set(F.struct("number", "fields", "block"))).alias(
                "segments"
            ),
        )
    )
    return _flat_map_rows(files, _read_unsegmented_captures, CAPTURE_SCHEMA).union(
        _flat_map_rows(groups, _reassemble_segments, CAPTURE_SCHEMA)
    )


def build_catalogue(captures: DataFrame) -> DataFrame:
    """Deduplicate the records from :func:`read_warc`, replacing each payload with its size in ``payload_bytes``.

    Revisits take the size and digest of the response they reference, and its page id as ``refers_to``.
    If that response is not in ``captures``, these columns are null and ``problem`` is ``missing_original``.
    """
    with_sizes = captures.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    entries = materialise(with_sizes.drop("payload", "archive").distinct())
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        entries.where(F.col("payload_digest").isNotNull())
        .groupBy(F.sha2("record_id", 256).alias("target"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "original"
            )
        )
    )
    revisits = entries.where(is_revisit).withColumn(
        "target", F.sha2(F.coalesce("refers_to_record", F.lit("")), 256)
    )
    resolved = join_salted(
        revisits, originals, "target", "record_id", "left"
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "refers_to": F.col("original.page_id"),
            "problem": F.coalesce(
                "problem", F.when(F.isnull("original"), "missing_original")
            ),
        }
    )
    return entries.where(~is_revisit).unionByName(
        resolved.drop("target", "original"), allowMissingColumns=True
    )
