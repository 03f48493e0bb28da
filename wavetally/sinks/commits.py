"""Tables written as a sequence of numbered commits, for upserts and streaming output.

Each commit is a separate Parquet partition that becomes visible once it is complete. Earlier commits are
immutable, so a failure at any point leaves the previous state intact and the commit can be retried.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from wavetally.operators.combine import broadcast_if_small, fits_broadcast
from wavetally.operators.ordering import latest_per_key
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import Warehouse

COMMIT_COLUMN = "commit_no"

# Number of commits between snapshots of a keyed table.
SNAPSHOT_INTERVAL = 4

# Number of key hash buckets. Snapshots are sorted by bucket so that a lookup of a few keys skips most of the data.
KEY_BUCKETS = 4096

_SNAPSHOT = "before_commit"


class AppendTable:
    """An append-only table in which each commit adds its rows exactly once."""

    def __init__(self, tables: Warehouse, name: str, schema: StructType):
        self.tables = tables
        self.name = name
        self.schema = schema

    def next_commit(self) -> int:
        """Return the first uncommitted number. Commit numbers are contiguous, which allows an exponential search."""

        def is_uncommitted(commit_no: int) -> bool:
            return not self.tables.has_partition(self.name, COMMIT_COLUMN, commit_no)

        upper_bound = next(
            filter(is_uncommitted, (2**exponent for exponent in count()))
        )
        return bisect_left(range(upper_bound), True, key=is_uncommitted)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all complete commits, or only those numbered below ``before``, including ``COMMIT_COLUMN``."""
        end = self.next_commit() if before is None else before
        commit_schema = StructType(
            [*self.schema, StructField(COMMIT_COLUMN, LongType())]
        )
        return self.tables.read(self.name, commit_schema).filter(
            F.col(COMMIT_COLUMN) < end
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest complete commit, or the one preceding ``before``. Returns no rows if there is none."""
        end = self.next_commit() if before is None else before
        return self.tables.read_partitions(
            self.name, COMMIT_COLUMN, range(end)[-1:], self.schema
        )

    def commit(self, commit_no: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as commit ``commit_no`` and return the stored rows. Only the latest commit can be retried."""
        expected = self.next_commit()
        if commit_no < expected - 1:
            raise ValueError(
                f"{self.name} is already past commit {commit_no}; was the stream's checkpoint lost?"
            )
        if commit_no > expected:
            raise ValueError(
                f"{self.name} lacks commit {expected}; was the table removed without its checkpoint?"
            )
        return self.tables.replace_partition(
            self.name, df.select(*self.schema.names), COMMIT_COLUMN, commit_no
        )


class KeyedTable:
    """An upsert table with one current row per key. A commit writes only changed keys, with their previous values.

    The current rows are periodically compacted into a snapshot in the table ``<name>_snapshots``. Reads merge the
    latest snapshot with subsequent commits. A snapshot is used only once it is complete and its source commits are
    retained, so a failure during compaction loses no data.
    """

    def __init__(
        self, tables: Warehouse, name: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.columns = schema.names
        self._tables = tables
        self._snapshots = f"{name}_snapshots"
        commit_field = StructField(COMMIT_COLUMN, LongType())
        value_fields = [
            StructField(field.name, field.dataType)
            for field in schema
            if field.name not in keys
        ]
        self._stored_type = StructType([*value_fields, commit_field])
        self._changes = AppendTable(
            tables,
            name,
            StructType([*schema, StructField("stored", self._stored_type)]),
        )
        self._commit_schema = StructType([*self._changes.schema, commit_field])
        self._snapshot_schema = StructType([*schema, commit_field]).add(
            "_bucket", IntegerType()
        )

    def next_commit(self) -> int:
        """Return the next commit number."""
        return self._changes.next_commit()

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(KEY_BUCKETS)).alias("_bucket")

    def _newest_snapshot(self, end: int) -> int:
        """Return the number of commits covered by the latest complete snapshot up to ``end``, or 0 if there is none."""
        candidates = reversed(range(SNAPSHOT_INTERVAL, end + 1, SNAPSHOT_INTERVAL))
        return next(
            (
                n
                for n in candidates
                if self._tables.has_partition(self._snapshots, _SNAPSHOT, n)
            ),
            0,
        )

    def _history(self, end: int) -> DataFrame:
        """Return the union of the latest snapshot and subsequent commits, up to but excluding commit ``end``."""
        start = self._newest_snapshot(end)
        deltas = self._tables.read_partitions(
            self._changes.name, COMMIT_COLUMN, range(start, end), self._commit_schema
        )
        deltas = deltas.select(*self.columns, COMMIT_COLUMN, self._bucket())
        if start == 0:
            return deltas
        return deltas.union(
            self._tables.read_partitions(
                self._snapshots, _SNAPSHOT, [start], self._snapshot_schema
            )
        )

    def _compact(self, end: int) -> None:
        """Write the latest snapshot due for the commits before ``end``, unless it already exists."""
        snapshot_no = end - end % SNAPSHOT_INTERVAL
        if self._newest_snapshot(end) < snapshot_no:
            by_bucket = self._history(snapshot_no).repartitionByRange("_bucket")
            snapshot = latest_per_key(
                by_bucket, ["_bucket", *self.keys], [COMMIT_COLUMN]
            )
            self._tables.replace_partition(
                self._snapshots, snapshot, _SNAPSHOT, snapshot_no
            )

    def read(self) -> DataFrame:
        """Return the latest committed row for each key."""
        end = self.next_commit()
        history = self._history(end)
        return (
            latest_per_key(history, self.keys, [COMMIT_COLUMN]) if end > 1 else history
        ).select(*self.columns)

    def with_stored(self, commit_no: int, df: DataFrame) -> DataFrame:
        """Add a ``stored`` column with each key's values before commit ``commit_no``, or null for new keys.

        ``df`` must have one row per key. A small batch reads only the snapshot buckets for its keys and
        avoids shuffling the rest of the table.
        """
        if commit_no == 0:
            return df.withColumn("stored", F.lit(None).cast(self._stored_type))
        df = checkpoint(df)
        history, batch_keys = self._history(commit_no), df.select(*self.keys)
        if fits_broadcast(batch_keys):
            batch_keys = batch_keys.to(
                StructType(
                    [self._snapshot_schema[name] for name in self.keys]
                ).toNullable()
            )
            buckets = [
                bucket
                for (bucket,) in batch_keys.select(self._bucket()).distinct().collect()
            ]
            pruned_history = history.filter(
                f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
            history = pruned_history.join(
                F.broadcast(batch_keys), self.keys, "left_semi"
            )
        stored = F.struct(*self._stored_type.names).alias("stored")
        return df.join(
            latest_per_key(history, self.keys, [COMMIT_COLUMN]).select(
                *self.keys, stored
            ),
            self.keys,
            "left",
        )

    def newer_rows(
        self, commit_no: int, df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Return each key's latest row by ``order`` with its ``stored`` row, keeping only new keys and newer rows."""
        stored_order = F.struct(*(f"stored.{name}" for name in order))
        joined = self.with_stored(commit_no, latest_per_key(df, self.keys, order))
        return joined.filter(
            F.col("stored").isNull() | (F.struct(*order) > stored_order)
        )

    def commit(self, commit_no: int, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, which must come from :meth:`with_stored` or :meth:`newer_rows`."""
        committed = self._changes.commit(commit_no, changes)
        # This commit may still be retried, so only earlier commits are safe to compact.
        self._compact(commit_no)
        return committed
