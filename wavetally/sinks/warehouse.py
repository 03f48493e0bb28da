"""A directory of Parquet tables that jobs write to.

It has the same layout as an input directory, so one job's output tables can be another job's input.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavetally import filesystem
from wavetally.functions.names import quoted
from wavetally.session import shared_folder, create_local_dataframe
from wavetally.sources.tables import table_path

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_SUCCESS"

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # By default Parquet buffers 100 rows before checking the page size, too late if each row holds an archive.
    "parquet.page.size.row.check.min": "1",
}

# Spark puts the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*$)")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    overwrite_mode: str = "static",
) -> None:
    """Overwrite ``path`` with ``df``. In ``dynamic`` mode, overwrite only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, **_WRITE_OPTIONS
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    log.info("Wrote %s.", path)


class Warehouse:
    """Named tables under ``root``, which defaults to a new subdirectory of the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{shared_folder(spark)}/wavetally-{uuid.uuid4().hex}"

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def has(self, table: str) -> bool:
        """Return whether a full write of the table has completed."""
        return filesystem.exists(self.spark, f"{self.path(table)}/{COMPLETE_MARKER}")

    def version(self, table: str, year: int | None = None) -> str | None:
        """Return a token that changes whenever the table or year partition is rewritten, or None if it is incomplete."""
        path = self.path(table) if year is None else f"{self.path(table)}/year={year}"
        if not filesystem.exists(self.spark, f"{path}/{COMPLETE_MARKER}"):
            return None
        data_file = filesystem.find_any_data_file(self.spark, path) or "no files"
        return write_id[0] if (write_id := _WRITE_ID.search(data_file)) else data_file

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table is returned as an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not filesystem.exists(self.spark, self.path(table)):
            return create_local_dataframe(self.spark, [], schema)
        return self._read_as(self.path(table), schema)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table and read it back. An interrupted write is safe to retry."""
        write_parquet(df, self.path(table), partition_by)
        return self._read_as(self.path(table), df.schema)

    def replace_years(
        self, table: str, df: DataFrame, years: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite all or selected ``year`` partitions of a table and return the whole table.

        Existing rows stay readable until all new rows are written, so a failed run loses no data.
        Each overwritten partition gets its own success marker, even if it is empty.
        """
        path = self.path(table)

        def list_partition_dirs() -> list[str]:
            if years is None:
                return filesystem.glob_paths(self.spark, path, "year=*")
            return [f"{path}/year={year}" for year in years]

        existing_dirs = (
            directory
            for directory in list_partition_dirs()
            if filesystem.exists(self.spark, directory)
        )
        old_files = {
            directory: filesystem.find_any_data_file(self.spark, directory)
            for directory in existing_dirs
        }
        write_parquet(df, path, ["year"], "dynamic")
        # Dynamic overwrite skips partitions with no new rows, so truncate them explicitly.
        for directory, old_file in old_files.items():
            if old_file and filesystem.exists(self.spark, old_file):
                write_parquet(df.drop("year").limit(0), directory)
        for directory in (
            [*list_partition_dirs(), path] if years is None else list_partition_dirs()
        ):
            filesystem.write_marker(self.spark, f"{directory}/{COMPLETE_MARKER}", "")
        return self._read_as(path, df.schema)

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: int | str
    ) -> DataFrame:
        """Overwrite one partition with ``df``, even if empty, then mark it complete and read it back."""
        partition_df = df.drop(column)
        path = f"{self.path(table)}/{column}={value}"
        write_parquet(partition_df, path)
        return self._read_as(path, partition_df.schema)

    def has_partition(self, table: str, column: str, value: int | str) -> bool:
        """Return whether a write of this partition has completed."""
        return filesystem.exists(
            self.spark, f"{self.path(table)}/{column}={value}/{COMPLETE_MARKER}"
        )

    def read_partitions(
        self, table: str, column: str, values: Iterable[int | str], schema: StructType
    ) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        partition_dirs = [f"{self.path(table)}/{column}={value}" for value in values]
        if not partition_dirs:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        return reader.parquet(*partition_dirs).selectExpr(*map(quoted, schema.names))

    def _read_as(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .selectExpr(*map(quoted, schema.names))
        )


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, this uses columnar compression and gives the optimiser accurate size statistics.
    """
    path = Warehouse(df.sparkSession).root
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
