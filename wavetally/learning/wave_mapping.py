"""Suggest a schema mapping for a new wave, learned from the waves that are already harmonised."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.lists import SEPARATOR, choices
from wavetally.functions.shares import share
from wavetally.operators.combine import union_all, with_group_totals
from wavetally.operators.ordering import top_per_group
from wavetally.operators.text_coding import classify_texts, trigrams, words
from wavetally.session import checkpoint, run_steps_concurrently, create_local_dataframe
from wavetally.sources import archives
from wavetally.sources.archives import read_blocks
from wavetally.sources.formats import DEFAULT_FORMAT, FileFormat
from wavetally.sources.tables import read_answers, read_questions
from wavetally.waves import COMMON_QUESTIONS, CORRECTED_WAVES, WAVES

# Weight of each facet in the similarity score between a new column and a known question.
FACET_WEIGHTS = {"answers": 0.5, "name": 0.25, "wording": 0.25}

# Maps each question whose answers are recoded to the fact column that holds the recoded value.
RECODED_COLUMNS = {
    "experience": "years_professional_experience",
    "education": "education_level",
    "study_status": "student",
    "titles": "has_analytics_title",
}


def _build_column_profiles(
    answers: DataFrame, names: DataFrame, question_texts: DataFrame
) -> DataFrame:
    """Compute the ``share`` of each ``term`` per ``year``, ``column_name`` and ``facet`` from the inputs' ``text``.

    Each row of ``answers`` represents ``weight`` identical answers. The digits of long numbers are masked, so
    amounts and timestamps are compared by format.
    """
    group_keys = ["year", "column_name", "facet"]
    text = F.col("text")
    is_long_number = (text < ":") & text.rlike(r"\A-?[0-9]{3}[0-9.:\- ]*+\z")
    masked_text = F.when(is_long_number, F.mask(text, digitChar=F.lit("0"))).otherwise(
        text
    )
    names, question_texts = (
        df.withColumn("weight", F.lit(1)) for df in (names, question_texts)
    )
    facets = {
        "answers": answers.withColumn("text", masked_text),
        "name": names,
        "wording": question_texts,
    }
    facet_dfs = (
        df.withColumn("facet", F.lit(facet)).select(*group_keys, text, "weight")
        for facet, df in facets.items()
    )
    terms = F.when(F.col("facet") == "name", trigrams(text)).otherwise(
        words(F.regexp_replace(text, r"\.0+\z", ""))
    )
    counts = (
        union_all(facet_dfs)
        .groupBy(*group_keys, text)
        .agg(F.sum("weight").alias("count"))
        .withColumn("term", F.explode(terms))
        .groupBy(*group_keys, "term")
        .agg(F.sum("count").alias("count"))
    )
    totals = with_group_totals(counts, group_keys, F.sum("count").alias("total"))
    return totals.select(*group_keys, "term", share("count", "total").alias("share"))


def _count_known_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers (``weight``) by ``year``, ``question``, raw ``text`` and recoded ``label``.

    Uses the corrected wave definitions, so known defects are not repeated in the suggestions.
    """
    answers = read_answers(
        spark,
        data_dir,
        "year",
        *COMMON_QUESTIONS,
        *RECODED_COLUMNS.values(),
        waves=CORRECTED_WAVES,
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string({RECODED_COLUMNS.get(name, 'NULL')})"
        for name in COMMON_QUESTIONS
    )
    unpivoted = answers.selectExpr(
        "year",
        f"stack({len(COMMON_QUESTIONS)}, {stack_args}) AS (question, text, label)",
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("weight"))


def _build_known_profiles(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Build column profiles for the harmonised waves, using the common question as ``column_name``."""
    sources = [
        (wave.year, question, name, list(wave.layout).index(name))
        for wave in WAVES
        for question, name in wave.sources.items()
    ]
    names = create_local_dataframe(
        answers.sparkSession,
        sources,
        "year int, column_name string, text string, ordinal bigint",
    )
    question_texts = questions.selectExpr(
        "year", "ordinal", "question_text AS text"
    ).join(F.broadcast(names.drop("text")), ["year", "ordinal"])
    return _build_column_profiles(
        answers.withColumnRenamed("question", "column_name"),
        names.coalesce(1),
        question_texts,
    )


def _build_new_profiles(blocks: DataFrame) -> DataFrame:
    names = archives.extract_headers(blocks).withColumn("text", F.col("column_name"))
    question_texts = archives.questions(blocks).withColumnRenamed(
        "question_text", "text"
    )
    return _build_column_profiles(
        archives.extract_cells(blocks).selectExpr("*", "value AS text", "1L AS weight"),
        names,
        question_texts,
    )


def _match_columns(
    known_profiles: DataFrame, new_profiles: DataFrame, min_confidence: float
) -> dict[str, tuple[str, float]]:
    """Return each question's column and confidence, using greedy one-to-one matching by descending similarity.

    Profile similarity is the Bhattacharyya coefficient. Each other question can claim at most one of a
    question's candidates, so only the top ``len(COMMON_QUESTIONS)`` per question are collected to the driver.
    """
    weight = F.create_map(*map(F.lit, chain(*FACET_WEIGHTS.items())))[F.col("facet")]
    similarities = (
        known_profiles.withColumnsRenamed(
            {"column_name": "question", "share": "known_share"}
        )
        .join(new_profiles.drop("year"), ["facet", "term"])
        .groupBy("year", "question", "column_name")
        .agg(
            F.round(
                F.sum(weight * F.sqrt(F.col("share") * F.col("known_share"))), 6
            ).alias("confidence")
        )
        .groupBy("question", "column_name")
        .agg(F.max("confidence").alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
        .join(new_profiles.filter("facet = 'name'"), "column_name", "left_semi")
    )
    candidates = top_per_group(
        similarities,
        ["question"],
        [F.desc("confidence"), "column_name"],
        len(COMMON_QUESTIONS),
    )
    matches, matched_columns = {}, set()
    for row in sorted(
        candidates.collect(),
        key=lambda row: (-row.confidence, row.question, row.column_name),
    ):
        if row.question not in matches and row.column_name not in matched_columns:
            matches[row.question] = (row.column_name, row.confidence)
            matched_columns.add(row.column_name)
    return matches


def _count_known_recodings(answers: DataFrame) -> DataFrame:
    """Return raw ``text`` to ``label`` counts per recoded ``question``, excluding ambiguous multi-title answers."""
    return answers.filter(
        F.col("question").isin(*RECODED_COLUMNS) & ~F.col("text").contains(SEPARATOR)
    ).drop("year")


def _match_answers(
    examples: DataFrame, cells: DataFrame, column_mappings: DataFrame
) -> DataFrame:
    is_titles = F.col("question") == "titles"
    answers = checkpoint(
        cells.join(
            F.broadcast(
                column_mappings.filter(F.col("question").isin(*RECODED_COLUMNS))
            ),
            "column_name",
        )
        .withColumn(
            "text",
            F.explode(F.when(is_titles, choices("value")).otherwise(F.array("value"))),
        )
        .groupBy("question", "column_name", "text")
        .agg(F.count("*").alias("responses"))
    )

    def tokenize(text: Column) -> Column:
        """Return the text's trigrams or words, plus an exact-match token that resolves previously seen answers."""
        return F.array_append(
            F.when(is_titles, trigrams(text)).otherwise(words(text)),
            F.concat(F.lit("="), text),
        )

    predictions = classify_texts(answers, examples, "question", tokenize)
    return answers.join(predictions, ["question", "text"], "left").withColumnsRenamed(
        {"text": "answer", "label": "maps_to"}
    )


def suggest_wave_mapping(
    spark: SparkSession,
    data_dir: str,
    year: int = WAVES[-1].year + 1,
    min_confidence: float = 0.35,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Suggest how a new wave's archives map to the fact schema, for manual review before declaring a ``Wave``.

    Rows of ``kind`` 'column' give the best-matching column for each common question, based on its answers,
    name and wording, or null if there is no confident match. Rows of ``kind`` 'answer' give what each
    experience, education and study answer ``maps_to``, and whether each title counts as analytics.
    Null means the respondent declined to answer or, with a ``confidence`` of 0, that no known answer is similar.
    """
    known_answers, questions, blocks = run_steps_concurrently(
        spark,
        lambda: checkpoint(_count_known_answers(spark, data_dir)),
        lambda: read_questions(spark, data_dir, [wave.year for wave in WAVES]),
        lambda: checkpoint(
            read_blocks(spark, data_dir, file_format, where=F.col("year") == year)
        ),
    )
    known_profiles, new_profiles = run_steps_concurrently(
        spark,
        lambda: _build_known_profiles(known_answers, questions),
        lambda: _build_new_profiles(blocks),
    )
    matches = _match_columns(known_profiles, new_profiles, min_confidence)
    column_mappings = create_local_dataframe(
        spark,
        [
            (question, *matches.get(question, (None, 0.0)))
            for question in COMMON_QUESTIONS
        ],
        "question string, column_name string, confidence double",
    )
    answer_mappings = _match_answers(
        _count_known_recodings(known_answers),
        archives.extract_cells(blocks),
        column_mappings,
    )
    return union_all([column_mappings, answer_mappings], allow_missing=True).select(
        F.lit(year).alias("year"),
        F.nvl2("answer", F.lit("answer"), F.lit("column")).alias("kind"),
        "question",
        "column_name",
        "answer",
        "maps_to",
        F.zeroifnull("confidence").alias("confidence"),
        "responses",
    )
