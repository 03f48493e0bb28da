"""Incremental refresh of the pipeline from landed archives to headline figures."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.functions.names import to_ddl_schema
from wavetally.operators.combine import union_all
from wavetally.operators.harmonise import harmonise, source_columns, with_null_columns
from wavetally.plans.analyses import count_titles, median_salaries
from wavetally.plans.facts import store_facts, read_stored_facts
from wavetally.plans.loading import QUARANTINE_TABLE, SUMMARY_TABLE, load_tables
from wavetally.session import run_concurrently, create_local_dataframe
from wavetally.sinks.publish import checksum
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.archives import unpack_archives
from wavetally.sources.downloads import LANDING_ORDER, current_archives, read_downloads
from wavetally.sources.formats import DEFAULT_FORMAT, FileFormat
from wavetally.waves import (
    FACT_TABLE,
    FACT_TYPES,
    WAVES,
    Wave,
    questions_table,
    responses_table,
)

log = logging.getLogger(__name__)

FIGURES_TABLE = "headline_figures"


def build_facts(
    tables: Warehouse, waves: Sequence[Wave], loaded_tables: Collection[str]
) -> None:
    """Overwrite the fact table's years for ``waves``. A wave whose table is not in ``loaded_tables`` has no rows."""

    def harmonise_wave(wave: Wave) -> DataFrame:
        return harmonise(
            with_null_columns(
                tables.read(responses_table(wave.year)), source_columns(wave)
            ),
            wave,
        )

    loaded_waves = [
        wave for wave in waves if responses_table(wave.year) in loaded_tables
    ]
    facts = run_concurrently(tables.spark, harmonise_wave, loaded_waves) or [
        create_local_dataframe(tables.spark, [], to_ddl_schema(FACT_TYPES))
    ]
    store_facts(tables, union_all(facts), [wave.year for wave in waves])


def compute_figures(tables: Warehouse, years: Sequence[int]) -> None:
    """Compute and write each year's share of analytics titles and median salaries from the stored fact table."""
    facts = read_stored_facts(tables).filter(F.col("year").isin(*years))
    titles = count_titles(facts).select(
        "year", "total_respondents", "analytics_titles", "percent_analytics_titles"
    )
    tables.replace(FIGURES_TABLE, titles.join(median_salaries(facts), "year", "left"))


def run_stage(
    tables: Warehouse,
    name: str,
    state: Callable[[], Mapping[object, object]],
    rebuild: Callable[[list], object],
) -> None:
    """Call ``rebuild`` with the stage's stale partition keys, or skip it if nothing changed since it last completed.

    ``state`` returns the inputs and output versions for each key, so a partition is also rebuilt when
    another job or an interrupted run has overwritten it.
    """

    def compute_digests() -> dict[object, str]:
        return {
            key: hashlib.sha256(repr((key, metadata)).encode()).hexdigest()
            for key, metadata in state().items()
        }

    marker_path = f"{tables.root}/_refresh/{name}"
    previous = json.loads(filesystem.read_marker(tables.spark, marker_path) or "null")
    current = compute_digests()
    if previous == sorted(current.values()):
        log.info("Skipping %s, which is up to date.", name)
        return
    rebuild([key for key, digest in current.items() if digest not in (previous or ())])
    filesystem.write_marker(
        tables.spark, marker_path, json.dumps(sorted(compute_digests().values()))
    )


def _refresh_raw_tables(
    tables: Warehouse, downloads: DataFrame, file_format: FileFormat
) -> None:
    # Safe to collect: there is at most one row per four-digit year.
    checksums = dict(
        downloads.dropna(subset="year")
        .groupBy("year")
        .agg(checksum("file_name", *LANDING_ORDER))
        .collect()
    )

    def get_state() -> dict[int, tuple]:
        shared = (
            file_format,
            tables.version(SUMMARY_TABLE),
            tables.version(QUARANTINE_TABLE),
        )
        return {
            year: (
                shared,
                year_checksum,
                tables.version(responses_table(year)),
                tables.version(questions_table(year)),
            )
            for year, year_checksum in checksums.items()
        }

    def load_years(years: list[int]) -> None:
        blocks = unpack_archives(
            current_archives(downloads.filter(F.col("year").isin(years))), file_format
        )
        load_tables(blocks, downloads, tables, kept_years=checksums.keys() - years)

    run_stage(tables, "raw_tables", get_state, load_years)


def _refresh_facts(tables: Warehouse, waves: Sequence[Wave]) -> None:
    versions = {
        row.table_name: tables.version(row.table_name)
        for row in tables.read(SUMMARY_TABLE).collect()
    }

    def get_state() -> dict[Wave, tuple]:
        return {
            wave: (
                versions.get(responses_table(wave.year)),
                tables.version(FACT_TABLE, wave.year),
            )
            for wave in waves
        }

    run_stage(
        tables,
        "fact_table",
        get_state,
        lambda stale_waves: build_facts(tables, stale_waves, versions),
    )


def _refresh_figures(tables: Warehouse, years: Sequence[int]) -> None:
    def get_state() -> dict[int, tuple]:
        return {
            year: (tables.version(FACT_TABLE, year), tables.version(FIGURES_TABLE))
            for year in years
        }

    run_stage(
        tables, "figures", get_state, lambda stale_years: compute_figures(tables, years)
    )


def refresh_from_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
    waves: Sequence[Wave] = WAVES,
) -> DataFrame:
    """Load the archives, build the fact table and write ``headline_figures`` with one row per year.

    Only years whose downloads, wave definition or stored tables have changed are reprocessed, so a restart
    resumes where the last run stopped. Fact table years outside ``waves`` are left unchanged.
    """
    tables = Warehouse(spark, warehouse)
    _refresh_raw_tables(tables, read_downloads(spark, data_dir), file_format)
    _refresh_facts(tables, waves)
    _refresh_figures(tables, [wave.year for wave in waves])
    return tables.read(FIGURES_TABLE)
