"""Open zip archives and parse their CSV members, the only ingestion step with no built-in Spark reader.

Parsing runs inside ``mapInArrow`` and streams, so a task never holds a whole decompressed member in memory.
Output rows are *blocks*: every archive entry produces at least one, and a parsed member produces one per
``RECORDS_PER_BLOCK`` records, each with the member's header. This lets Spark resolve field names without
a join. A record with more fields than the header is moved to ``over_long`` and replaced with a null
placeholder, which preserves the numbering of the other records.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import count, islice

import pyarrow as pa
import pyarrow.compute as pc

from wavetally.session import register_pickle_by_value
from wavetally.sources.formats import BROKEN, OTHER, RESPONSES, FileFormat, column_names

register_pickle_by_value(__name__)

BLOCK_SCHEMA = pa.schema(
    {
        "download_id": pa.int64(),
        "file_name": pa.string(),
        "year": pa.int32(),
        "position": pa.int32(),
        "member": pa.string(),
        "size_bytes": pa.int64(),
        "kind": pa.string(),
        "used": pa.bool_(),
        "header": pa.list_(pa.string()),
        "column_names": pa.list_(pa.string()),
        "records_before": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
        "over_long": pa.list_(
            pa.struct({"record_no": pa.int64(), "fields": pa.list_(pa.string())})
        ),
    }
)

# Small enough that a Parquet reader's batch of 4,096 blocks stays within tens of megabytes.
RECORDS_PER_BLOCK = 32
BLOCKS_PER_BATCH = 256

_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_validated_archive(
    content: bytes, member_kinds: dict[str, str]
) -> tuple[zipfile.ZipFile, set[int]]:
    """Return the open archive and the positions of its selected members: the last entry of each kind.

    Those members are read in full up front, so a corrupt archive is rejected rather than partially loaded.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    entries = archive.infolist()
    position_by_kind = {
        member_kinds[entry.filename]: position
        for position, entry in enumerate(entries)
        if entry.filename in member_kinds
    }
    for position in position_by_kind.values():
        with archive.open(entries[position]) as member:
            while member.read(1 << 20):
                pass
    return archive, set(position_by_kind.values())


def _read_member_blocks(
    member: io.IOBase, encoding: str, with_records: bool
) -> Iterator[dict]:
    lines = io.TextIOWrapper(member, encoding=encoding, errors="replace", newline="")
    records = filter(None, csv.reader(lines))
    header = next(records, [])
    names = column_names(header)
    for offset in count(step=RECORDS_PER_BLOCK):
        block = list(islice(records, RECORDS_PER_BLOCK if with_records else 0))
        if offset and not block:
            return
        yield {
            "header": header,
            "column_names": names,
            "records_before": offset,
            "records": [
                record if len(record) <= len(header) else None for record in block
            ],
            "over_long": [
                numbered_record
                for numbered_record in enumerate(block, offset + 1)
                if len(numbered_record[1]) > len(header)
            ],
        }


def _read_archive_blocks(
    download: dict, file_format: FileFormat, records_of: Collection[str]
) -> Iterator[dict]:
    source_metadata = {
        name: download[name] for name in ("download_id", "file_name", "year")
    }
    member_kinds = file_format.member_kinds(download["year"])
    try:
        archive, selected_positions = _open_validated_archive(
            download["file_bytes"], member_kinds
        )
    except _ARCHIVE_READ_ERRORS:
        yield {**source_metadata, "kind": BROKEN, "used": False, "records_before": 0}
        return
    for position, entry in enumerate(archive.infolist()):
        kind = member_kinds.get(entry.filename, OTHER)
        member_metadata = {
            **source_metadata,
            "position": position,
            "member": entry.filename,
            "size_bytes": entry.file_size,
        }
        if position not in selected_positions:
            yield {**member_metadata, "kind": kind, "used": False, "records_before": 0}
            continue
        with archive.open(entry) as member:
            for block in _read_member_blocks(
                member, file_format.encoding, kind in records_of
            ):
                yield {**member_metadata, "kind": kind, "used": True, **block}


def _to_batch(blocks: list[dict], null_tokens: pa.Array) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
    block_records = batch["records"]
    record_fields = block_records.values
    fields = pc.if_else(
        pc.is_in(record_fields.values, null_tokens), None, record_fields.values
    )
    record_fields = pa.ListArray.from_arrays(
        record_fields.offsets, fields, mask=record_fields.is_null()
    )
    records = pa.ListArray.from_arrays(block_records.offsets, record_fields)
    return batch.set_column(BLOCK_SCHEMA.get_field_index("records"), "records", records)


def _read_plain_file_blocks(download: dict, file_format: FileFormat) -> Iterator[dict]:
    source_metadata = {
        name: download[name] for name in ("download_id", "file_name", "year")
    }
    for block in _read_member_blocks(
        io.BytesIO(download["file_bytes"]), file_format.encoding, with_records=True
    ):
        yield {**source_metadata, "kind": RESPONSES, "used": True, **block}


def _iter_block_batches(
    downloads: Iterable[pa.RecordBatch],
    file_format: FileFormat,
    block_reader: Callable[[dict], Iterator[dict]],
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    null_tokens = pa.array(file_format.null_tokens, pa.string())
    blocks = (
        block
        for batch in downloads
        for download in batch.to_pylist()
        for block in block_reader(download)
    )
    while batch_blocks := list(islice(blocks, BLOCKS_PER_BATCH)):
        yield _to_batch(batch_blocks, null_tokens)


def unzip(
    downloads: Iterable[pa.RecordBatch],
    file_format: FileFormat,
    records_of: Collection[str],
) -> Iterator[pa.RecordBatch]:
    """Parse batches of archives into blocks: headers for selected members, plus records for kinds in ``records_of``."""
    return _iter_block_batches(
        downloads,
        file_format,
        lambda download: _read_archive_blocks(download, file_format, records_of),
    )


def split_plain_files(
    downloads: Iterable[pa.RecordBatch], file_format: FileFormat
) -> Iterator[pa.RecordBatch]:
    """Parse batches of uncompressed response files into blocks."""
    return _iter_block_batches(
        downloads,
        file_format,
        lambda download: _read_plain_file_blocks(download, file_format),
    )
