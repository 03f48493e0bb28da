"""Jobs that build the response fact table and its row-level derived tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.functions.formats import usd_label
from wavetally.functions.lists import UNSET
from wavetally.functions.names import quoted, to_ddl_schema
from wavetally.operators.choices import explode_choices
from wavetally.operators.combine import union_by_year, union_all
from wavetally.operators.harmonise import (
    harmonise,
    harmonise_answers,
    source_columns,
    split_lists,
    with_null_columns,
)
from wavetally.operators.ordering import first_rows
from wavetally.session import checkpoint
from wavetally.sinks.commits import KeyedTable
from wavetally.sinks.delimited import write_delimited
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.archives import align_records, read_blocks
from wavetally.sources.downloads import read_downloads
from wavetally.sources.formats import DEFAULT_FORMAT, RESPONSES, FileFormat
from wavetally.sources.tables import (
    TRACE_COLUMNS,
    read_answers,
    read_facts,
    read_responses,
    read_traced_responses,
    list_stored_years,
)
from wavetally.waves import (
    EARLY_WAVE,
    FACT_COLUMNS,
    FACT_TABLE,
    FACT_TYPES,
    FIRST_YEAR,
    FORM_KEY,
    LIST_COLUMNS,
    RESPONDENT_KEY,
    STAMP_COLUMNS,
    WAVE_2019_CORRECTED,
    WAVE_2020,
    WAVES,
    Wave,
)

LATEST_COLUMNS = (
    *FORM_KEY,
    "country",
    "employment_status",
    "annual_salary_usd",
    "education_level",
    "has_analytics_title",
)

# The (month, day) on which the survey tool delivers its interim batch.
INTERIM_DELIVERY = (3, 15)

PREVIEW_ROWS = 100
PREVIEW_COLUMNS = (
    "year",
    "respondent",
    "country",
    "titles",
    "years_professional_experience",
    "education_level",
    "annual_salary_usd",
)


def read_stored_facts(store: Warehouse) -> DataFrame:
    """Read the stored fact table, or return an empty DataFrame if it was never written."""
    return store.read(FACT_TABLE, to_ddl_schema(FACT_TYPES))


def store_facts(
    store: Warehouse, facts: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Overwrite the fact table, or only the given year partitions, and return the full table."""
    return store.replace_years(FACT_TABLE, facts, years)


def store_waves(data_dir: str, store: Warehouse, waves: Sequence[Wave]) -> DataFrame:
    """Overwrite the year partitions of ``waves`` from their raw tables, and return the full fact table."""
    return store_facts(
        store,
        read_facts(store.spark, data_dir, waves=waves),
        [wave.year for wave in waves],
    )


def _find_missing_waves(data_dir: str, store: Warehouse) -> list[Wave]:
    """Return the default waves to backfill from ``data_dir`` if the fact table was never written in full."""
    if store.has(FACT_TABLE):
        return []
    missing_waves = [
        wave for wave in WAVES if not store.has_partition(FACT_TABLE, "year", wave.year)
    ]
    if not filesystem.exists(store.spark, store.path(FACT_TABLE)):
        return missing_waves
    available_years = list_stored_years(store.spark, data_dir)
    return [wave for wave in missing_waves if wave.year in available_years]


def backfill_facts(data_dir: str, store: Warehouse) -> DataFrame:
    """Backfill missing waves and return the stored fact table. Existing partitions are left unchanged."""
    missing_waves = _find_missing_waves(data_dir, store)
    return (
        store_waves(data_dir, store, missing_waves)
        if missing_waves
        else read_stored_facts(store)
    )


def read_current_facts(
    spark: SparkSession, data_dir: str, warehouse: str | None, *columns: str
) -> DataFrame:
    """Read the given fact columns (all by default) without writing anything.

    Rows come from ``warehouse``, including corrected and added waves. Missing waves are computed on the fly,
    as are all waves if no warehouse is given.
    """
    if warehouse is None:
        return read_facts(spark, data_dir, *columns)
    store = Warehouse(spark, warehouse)
    missing_waves = _find_missing_waves(data_dir, store)
    facts = read_stored_facts(store).filter(
        ~F.col("year").isin([wave.year for wave in missing_waves])
    )
    facts = facts.select(*(columns or FACT_COLUMNS))
    return (
        facts.unionByName(read_facts(spark, data_dir, *columns, waves=missing_waves))
        if missing_waves
        else facts
    )


def fct_all_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    waves: Sequence[Wave] = WAVES,
) -> DataFrame:
    """Harmonise the waves' schemas and write the fact table, one row per response.

    Fails before anything is written if a wave is missing a declared column.
    """
    return store_facts(
        Warehouse(spark, warehouse), read_facts(spark, data_dir, waves=waves)
    )


def harmonise_new_wave(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wave: Wave = WAVE_2020,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load a new wave from its archives into the fact table, overwriting only that year's partition."""
    in_wave = F.col("year") == wave.year
    blocks = read_blocks(
        spark, data_dir, file_format, records_of=[RESPONSES], where=in_wave
    )
    facts = harmonise(align_records(blocks, source_columns(wave)), wave)
    return store_facts(Warehouse(spark, warehouse), facts, [wave.year]).filter(in_wave)


def rebuild_one_wave(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wave: Wave = WAVE_2019_CORRECTED,
) -> DataFrame:
    """Rebuild one fact partition from a corrected wave definition, and return before/after experience bucket counts.

    By default this fixes the 2019 answer '8', which the published mapping assigns to '10+ years'.
    Missing waves are backfilled first.
    """
    store = Warehouse(spark, warehouse)
    group_cols = ("year", "years_professional_experience")
    counts_before = checkpoint(
        backfill_facts(data_dir, store)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("rows_before"))
    )
    rebuilt_facts = store_waves(data_dir, store, [wave])
    counts_after = rebuilt_facts.groupBy(*group_cols).agg(
        F.count("*").alias("rows_after")
    )
    return (
        union_all([counts_before, counts_after], allow_missing=True)
        .groupBy(*group_cols)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
    )


def merge_deliveries(store: Warehouse, batches: Sequence[DataFrame]) -> DataFrame:
    """Upsert batches into ``latest_responses``, replacing a respondent's row only with a later submission.

    Each upsert is atomic and idempotent.
    """
    target_table = KeyedTable(
        store, "latest_responses", batches[0].schema, RESPONDENT_KEY
    )
    for batch in batches:
        commit = target_table.next_commit()
        target_table.commit(
            commit, target_table.newer_rows(commit, batch, order=["submitted_at"])
        )
    return target_table.read()


def upsert_latest_responses(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Keep each respondent's latest submission by upserting the interim batch and then the final batch."""
    submissions = read_facts(spark, data_dir, *LATEST_COLUMNS)
    month, day = INTERIM_DELIVERY
    is_interim = F.expr(
        f"submitted_at < make_timestamp_ntz(year, {month}, {day}, 0, 0, 0)"
    )
    return merge_deliveries(
        Warehouse(spark, warehouse),
        [submissions.filter(is_interim), submissions.filter(~is_interim)],
    )


def analytics_title_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each response has an analytics title and whether it has only analytics titles."""
    return read_facts(
        spark,
        data_dir,
        "year",
        "respondent",
        "has_analytics_title",
        "has_analytics_title_only",
    )


def _count_recoded_answers(
    spark: SparkSession, data_dir: str, raw_col: str, recoded_col: str
) -> DataFrame:
    answers = read_facts(
        spark, data_dir, "year", raw_col, recoded_col
    ).withColumnRenamed(raw_col, "answer")
    return answers.groupBy("year", "answer", recoded_col).agg(
        F.count("*").alias("responses")
    )


def experience_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per wave, raw experience answer and the bucket it maps to."""
    return _count_recoded_answers(
        spark, data_dir, "experience", "years_professional_experience"
    )


def education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per wave, raw education answer and the level it maps to."""
    return _count_recoded_answers(spark, data_dir, "education", "education_level")


def usd_salary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct salary with its compact label, such as $62.5K, and its response count."""
    salary = F.col("annual_salary_usd")
    return (
        read_facts(spark, data_dir, "annual_salary_usd")
        .filter(salary.isNotNull())
        .groupBy(salary)
        .count()
        .select(
            salary, usd_label(salary).alias("label"), F.col("count").alias("responses")
        )
    )


def response_selections(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``response_selections``: multi-select answers cleaned and exploded to one row per selected option."""
    answers = read_answers(spark, data_dir, "year", "respondent", *LIST_COLUMNS)
    selections = explode_choices(answers, ["year", "respondent"], LIST_COLUMNS)
    return Warehouse(spark, warehouse).replace("response_selections", selections)


def _unpivot_answers(responses: DataFrame) -> DataFrame:
    question_dtypes = {
        name: dtype for name, dtype in responses.dtypes if name not in STAMP_COLUMNS
    }
    structs_sql = ", ".join(
        (
            f"named_struct('text_value', {quoted(name)}, 'number_value', double(NULL))"
            if dtype == "string"
            else f"named_struct('text_value', string(NULL), 'number_value', double({quoted(name)}))"
        )
        for name, dtype in question_dtypes.items()
    )
    return (
        responses.selectExpr(
            *STAMP_COLUMNS, f"posexplode(array({structs_sql})) AS (place, answer)"
        )
        .select(
            *STAMP_COLUMNS,
            F.get(F.lit(list(question_dtypes)), "place").alias("column_name"),
            "answer.*",
        )
        .filter("text_value IS NOT NULL OR number_value IS NOT NULL")
    )


def answers_long(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``answers_long``: one row per non-null answer, in a long format that fits any wave's schema."""
    answers = union_by_year(read_responses(spark, data_dir), _unpivot_answers)
    return Warehouse(spark, warehouse).replace("answers_long", answers)


def _answers_with_order(
    spark: SparkSession, data_dir: str, columns: Sequence[str], waves: Sequence[Wave]
) -> tuple[DataFrame, list[str]]:
    """Return harmonised answers and the sort columns that order each year's rows deterministically.

    Rows sort by ``STAMP_COLUMNS``. If a wave has no timestamps, none are imputed: ties are broken by position in
    the source archive, where known, and then by the answer values.
    """
    responses_by_year = read_traced_responses(
        spark, data_dir, [wave.year for wave in waves]
    )

    def harmonise_wave(wave: Wave) -> DataFrame:
        with_lineage = with_null_columns(
            responses_by_year[wave.year], TRACE_COLUMNS, "bigint"
        )
        with_timestamp = with_null_columns(
            with_lineage, source_columns(wave, ["submitted_at"])
        )
        return harmonise_answers(
            with_timestamp, wave, [*columns, "submitted_at"], keep=TRACE_COLUMNS
        )

    has_timestamps = all(
        wave.sources.get("submitted_at") in responses_by_year[wave.year].columns
        for wave in waves
    )
    has_lineage = any(
        TRACE_COLUMNS[0] in df.columns for df in responses_by_year.values()
    )
    sort_cols = [
        *STAMP_COLUMNS,
        *(TRACE_COLUMNS if has_lineage else ()),
        *(() if has_timestamps else columns),
    ]
    return union_all(map(harmonise_wave, waves)), sort_cols


def _build_preview(
    answers: DataFrame, sort_cols: Sequence[str], rows: int
) -> DataFrame:
    return split_lists(
        first_rows(answers, [F.desc("year"), *sort_cols], rows).select(
            "row_index", *PREVIEW_COLUMNS
        )
    )


def _export_facts(
    answers: DataFrame, sort_cols: Sequence[str], output_dir: str
) -> DataFrame:
    # Exact duplicates tie on every column. A unique tiebreaker lets the sort spread them across tasks, avoiding skew.
    with_tiebreaker = answers.fillna(UNSET, list(LIST_COLUMNS)).withColumn(
        "_copy", F.monotonically_increasing_id()
    )
    return write_delimited(
        with_tiebreaker, FACT_COLUMNS, ["year", *sort_cols, "_copy"], output_dir
    )


def preview_responses(
    spark: SparkSession,
    data_dir: str,
    rows: int = PREVIEW_ROWS,
    waves: Sequence[Wave] = WAVES,
) -> DataFrame:
    """Return the first fact rows in a deterministic order, latest wave first."""
    return _build_preview(
        *_answers_with_order(spark, data_dir, PREVIEW_COLUMNS, waves), rows
    )


def export_fact_delimited(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    waves: Sequence[Wave] = WAVES,
) -> DataFrame:
    """Export all fact rows to ``fact_export`` as pipe-delimited text with a header and a consecutive row index."""
    output_dir = f"{Warehouse(spark, warehouse).root}/fact_export"
    return _export_facts(
        *_answers_with_order(spark, data_dir, FACT_COLUMNS, waves), output_dir
    )


def backfill_early_waves(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Backfill the pre-2017 waves from their archives into the fact table, overwriting only their partitions.

    These waves have no ids or timestamps, so rows are ordered by download and position in the file. The first rows
    are written to ``early_preview``. All rows are exported to ``early_export``, and the exported lines are returned.
    """
    store = Warehouse(spark, warehouse)
    is_early = F.col("year") < FIRST_YEAR
    blocks = read_blocks(
        spark, data_dir, file_format, records_of=[RESPONSES], where=is_early
    )
    records = align_records(
        blocks, source_columns(EARLY_WAVE), by="header", keep=["year"]
    )
    answer_cols = [name for name in FACT_COLUMNS if name != "year"]
    answers = checkpoint(
        harmonise_answers(
            records, EARLY_WAVE, answer_cols, keep=["year", *TRACE_COLUMNS]
        )
    )
    years = [
        row.year
        for row in read_downloads(spark, data_dir)
        .filter(is_early)
        .select("year")
        .distinct()
        .collect()
    ]
    if years:
        store_facts(store, split_lists(answers).select(*FACT_COLUMNS), years)
    store.replace("early_preview", _build_preview(answers, TRACE_COLUMNS, PREVIEW_ROWS))
    return _export_facts(answers, TRACE_COLUMNS, f"{store.root}/early_export")
