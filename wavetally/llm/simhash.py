"""Near-duplicate detection using SimHash and a grid-based range join on segment popcounts.

Each fingerprint is split into segments whose popcounts form its grid coordinates. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Two points within distance d are both within ceil(d/2) of some cell. The range join therefore replicates
each distinct fingerprint to its neighbouring cells and compares fingerprints that share a cell. Fingerprints that
provably have no match are pruned first to avoid unnecessary replication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.llm.components import connected_components
from wavetally.llm.frames import DOCUMENT_KEY, document_key, join_documents, join_salted
from wavetally.llm.texts import TokenizedTexts, count_bits_per_segment, make_text_udf
from wavetally.operators.ordering import top_per_group
from wavetally.sinks.warehouse import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Unrelated fingerprints map to the same point with probability 10^-13 for 2-bit segments and 10^-9 for 4-bit segments.
# This keeps random collisions below the document count for corpora of tens of billions of documents.
SEGMENT_BITS = 2

_BITS = 64
_HASH_SEED = 42
_WHITE_SPACE = b" \t\n\v\f\r"


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: Sequence[str]) -> dict[str, np.ndarray]:
        tokens = TokenizedTexts.of(texts, _WHITE_SPACE)
        starts, ends = tokens.windows(shingle_words)
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, tokens.phrases(starts, ends), repeat(_HASH_SEED)
            ),
            "<u8",
        )
        offsets = np.searchsorted(starts, tokens.text_offsets)
        majority = (
            2 * count_bits_per_segment(hashes.view(np.uint8).reshape(-1, 8), offsets)
            > np.diff(offsets)[:, None]
        )
        return {
            "fingerprint": np.packbits(majority.ravel(), bitorder="little").view("<i8")
        }

    return make_text_udf(compute_fingerprints, "fingerprint bigint")(text)[
        "fingerprint"
    ]


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set. The highest bit is the sign bit."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _prune_isolated_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Prune most of the distinct ``fingerprints`` that have no neighbour within ``max_distance`` bits.

    By the pigeonhole principle, neighbours match on at least one of ``max_distance + 1`` bit blocks, and on one of as
    many sub-blocks of the remaining bits. Each fingerprint is shuffled once per block, and its sub-blocks are
    compared within the partition.
    """
    num_blocks = max_distance + 1
    blocks = [range(start, _BITS, num_blocks) for start in range(num_blocks)]
    remaining_bits = [
        [bit for bit in range(_BITS) if bit not in block] for block in blocks
    ]
    block_masks = F.lit([_build_bitmask(block) for block in blocks])
    part_masks = F.lit(
        [
            [_build_bitmask(bits[i::num_blocks]) for i in range(num_blocks)]
            for bits in remaining_bits
        ]
    )
    block_bits = F.expr("fingerprint & block_mask")
    part_bits = F.expr("fingerprint & part_mask")
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.select(
            "fingerprint", F.posexplode(block_masks).alias("block", "block_mask")
        )
        .repartition(num_partitions, block_bits)
        .withColumn("part_mask", F.explode(part_masks[F.col("block")]))
        .select(
            "fingerprint",
            F.count("*").over(Window.partitionBy(block_bits, part_bits)).alias("alike"),
        )
        .filter("alike > 1")
        .select("fingerprint")
        .distinct()
    )


def cells_around(
    fingerprints: DataFrame, radius: int, segment_bits: int = SEGMENT_BITS
) -> DataFrame:
    """Expand each ``fingerprint`` to every ``cell`` within Manhattan distance ``radius`` of its grid point.

    A cell is packed into a single integer, with each segment's popcount stored at that segment's bit offset.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("Segments must have 2, 4, 8 or 16 bits.")
    shifts = range(0, _BITS, segment_bits)
    mask = (1 << segment_bits) - 1
    popcounts = (
        (F.bit_count(F.shiftright("fingerprint", shift).bitwiseAND(mask)), shift)
        for shift in shifts
    )
    shifted_counts = (
        F.shiftleft(count.cast("bigint"), shift) for count, shift in popcounts
    )
    cells = fingerprints.select(
        "fingerprint",
        reduce(lambda acc, x: acc.bitwiseOR(x), shifted_counts).alias("cell"),
    )

    steps = [(0, 0), *((shift, delta) for shift in shifts for delta in (-1, 1))]
    moves = F.array(
        *(
            F.struct(F.lit(shift).alias("shift"), F.lit(delta).alias("change"))
            for shift, delta in steps
        )
    )
    for hop in range(radius):
        cells = (
            cells.select("*", F.inline(moves))
            .withColumn("bits", F.expr(f"shiftright(cell, shift) & {mask}"))
            .filter(f"bits + change BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint", "cell ^ shiftleft(bits ^ (bits + change), shift) AS cell"
            )
        )
        cells = cells.distinct() if hop else cells
    return cells


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch cell-sorted input into arrays of cells and fingerprints so that no cell spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs and return ``roots``, mapping each item to the smallest member of its set."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _find_spanning_edges(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs within each cell and return a spanning forest, with at most one edge per fingerprint."""
    rows = np.flatnonzero(cells[:-1] == cells[1:])
    nodes = np.union1d(fingerprints[rows], fingerprints[rows + 1])
    roots, offset = np.arange(len(nodes)), 1
    while len(rows):
        pairs = np.stack([fingerprints[rows], fingerprints[rows + offset]])
        is_match = (
            np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        )
        roots = _union_sets(roots, *np.searchsorted(nodes, pairs[:, is_match]))
        offset += 1
        rows = rows[rows + offset < len(cells)]
        rows = rows[cells[rows] == cells[rows + offset]]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"left": nodes[roots][has_parent], "right": nodes[has_parent]}
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return edges (``left``, ``right``) that transitively connect all fingerprints within ``max_distance`` bits.

    Fingerprints are deduplicated first and cells have unit width, so even a very large near-duplicate cluster is
    spread over many small cells. A distance of 1 or 2 replicates each fingerprint to about 50 cells. A distance of 3
    or 4 replicates it to about 1,200, in which case wider segments are cheaper on a smaller corpus.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(*rows, max_distance)
            for rows in _rebatch_by_cell(batches)
        )

    distinct = fingerprints.select("fingerprint").dropna().distinct()
    cells = cells_around(
        _prune_isolated_fingerprints(distinct, max_distance),
        (max_distance + 1) // 2,
        segment_bits,
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_candidates, "left bigint, right bigint")
    )


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and ``fingerprint``, plus the key of its group's canonical document as ``keeper``."""
    hashed = materialise(
        documents.select(
            *document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(link_fingerprints(hashed, max_distance)).toDF(
        "fingerprint", "root"
    )
    min_keys = hashed.groupBy("fingerprint").agg(
        F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)).alias("keeper")
    )
    # Both sides have one row per fingerprint, so this join has no hot key and can reuse the aggregate's shuffle.
    min_keys = materialise(min_keys.join(roots, "fingerprint", "left"))
    linked = min_keys.filter("root IS NOT NULL")
    unlinked = min_keys.filter("root IS NULL")
    canonical_keys = linked.groupBy("root").agg(F.min("keeper").alias("keeper"))
    merged = join_salted(linked.drop("keeper"), canonical_keys, "root", "fingerprint")
    return join_salted(
        hashed, unlinked.unionByName(merged).drop("root"), "fingerprint", "doc_id"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Texts without words form one group. Duplicate rows are preserved. Rows
    with null ids are grouped normally, and ``component_id`` is null only if every id in the group is null.
    """
    groups = _with_canonical_keys(documents, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by content hash.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_key") == F.col("keeper.text_key")
    )
    grouped = _with_canonical_keys(documents, shingle_words, max_distance).groupBy(
        *DOCUMENT_KEY, is_canonical.alias("stays")
    )
    duplicate_keys = materialise(
        grouped.count().filter("NOT stays OR count > 1").drop("count")
    )
    deduped = join_documents(documents, duplicate_keys, "left_anti").select("row")
    duplicate_canonical_keys = duplicate_keys.filter("stays")
    if not duplicate_canonical_keys.isEmpty():
        ties = join_documents(documents, duplicate_canonical_keys, "left_semi")
        deduped = deduped.union(
            top_per_group(ties, DOCUMENT_KEY, [F.xxhash64(F.to_json("row"))], 1).select(
                "row"
            )
        )
    return deduped.select("row.*")
