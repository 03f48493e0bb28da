"""Evaluate models on held-out responses, independently of their self-reported metrics, and check for data leakage."""

import math
import shutil
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel

from tests import awkward
from tests.brute_force import clean_choices
from tests.helpers import (
    assert_same_rows,
    configured,
    make_download,
    make_response,
    run_reference_sql,
    make_survey_zip,
    read_table_rows,
    write_data_folder,
    write_table,
)
from wavetally.functions.names import to_ddl_schema
from wavetally.learning.features import fit_vocabulary, traits
from wavetally.learning.pay import impute_salaries, salary_drivers
from wavetally.learning.recommendations import recommend_languages
from wavetally.learning.roles import code_write_in_titles, predict_analytics_title
from wavetally.learning.segments import merge_clusters, respondent_segments
from wavetally.learning.wave_mapping import suggest_wave_mapping
from wavetally.operators.choices import LANGUAGES_USED, LANGUAGES_WANTED
from wavetally.sources.downloads import DOWNLOAD_SCHEMA, DOWNLOADS_TABLE
from wavetally.sources.tables import read_facts, read_table, table_path
from wavetally.waves import (
    COMMON_QUESTIONS,
    FORM_KEY,
    SALARY,
    WAVE_2019,
    WAVES,
    questions_table,
    responses_table,
)

MIN_EVALUATION_ROWS = 1_000


def _load_responses_by_key(data_dir):
    return {
        tuple(row[name] for name in FORM_KEY): row
        for row in run_reference_sql(data_dir, "stream_fact_append")
    }


def _index_by_response_key(df):
    rows = df.collect()
    rows_by_key = {row[:3]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _copy_with_replaced_held_out_answers(source, target, question, answer):
    """Copy the response tables, setting `question` to the same synthetic `answer` in every held-out response."""
    for wave in WAVES:
        rows = read_table_rows(source, responses_table(wave.year))
        modified = [
            (
                {**row, wave.sources[question]: answer}
                if row["respondent"] % 5 == 0
                else row
            )
            for row in rows
        ]
        write_table(
            target, responses_table(wave.year), to_ddl_schema(wave.layout), modified
        )
    return str(target)


def _fit_least_squares(data_dir):
    terms = [
        "analytics",
        "student",
        "advanced_degree",
        "3-5 years",
        "6-10 years",
        "10+ years",
    ]
    rows_by_year = defaultdict(list)
    for row in run_reference_sql(data_dir, "fct_all_responses"):
        is_complete = None not in (
            row["country"],
            row["years_professional_experience"],
            row[SALARY],
        )
        if is_complete and 1e3 <= row[SALARY] <= 1e6:
            rows_by_year[row["year"]].append(row)
    for year, rows in rows_by_year.items():
        countries = sorted({row["country"] for row in rows})
        design = [
            [
                row["has_analytics_title"],
                row["student"],
                row["education_level"] in ("Masters", "Advanced"),
            ]
            + [row["years_professional_experience"] == bucket for bucket in terms[3:]]
            + [row["country"] == country for country in countries]
            for row in rows
        ]
        coefficients, _, rank, _ = np.linalg.lstsq(
            np.array(design, float), np.log([row[SALARY] for row in rows])
        )
        for term, coefficient in zip(terms, coefficients):
            yield year, term, (
                float(coefficient) if rank == len(coefficients) else None
            ), len(rows)


def test_salary_coefficients_match_ols_with_country_dummies(spark, data_dir):
    assert_same_rows(
        salary_drivers(spark, data_dir), _fit_least_squares(data_dir), tolerance=1e-8
    )


def test_salary_coefficients_are_null_when_terms_are_collinear(spark, tmp_path):
    # With the lowest experience bucket empty, the other three dummies sum to the intercept.
    responses = [
        row
        for row in awkward.forms()
        if row.get("experience") not in ("1", "Less than 1 year")
    ]
    result = salary_drivers(spark, write_data_folder(tmp_path, responses)).collect()
    assert {row.year for row in result if row.coefficient is None} == {2019}
    assert_same_rows(result, _fit_least_squares(str(tmp_path)), tolerance=1e-8)


def test_segments_are_fitted_on_materialized_vectors_without_text_columns(
    spark, tmp_path, monkeypatch, capsys
):
    fit_inputs, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda estimator, df: fit_inputs.append(df) or original_fit(estimator, df),
    )
    answers = ["Go;R", "R; Go;Go", "C", "Unset", None]
    input_dir = write_data_folder(
        tmp_path,
        [
            make_response(respondent=n, **{LANGUAGES_USED: used})
            for n, used in enumerate(answers)
        ],
    )
    result_df = respondent_segments(spark, input_dir)
    assert_same_rows(
        result_df.select("respondent", "item_count", "segment"),
        [(0, 2, 0), (1, 2, 0), (2, 1, 1)],
    )
    (vectors_df,) = fit_inputs
    assert sorted(vectors_df.columns) == ["features", "forms"]
    assert sorted(
        (row.forms, row.features.numNonzeros()) for row in vectors_df.collect()
    ) == [(1, 1), (2, 2)]
    vectors_df.explain()
    assert "UDF" not in capsys.readouterr().out


def test_merge_clusters_merges_nearest_and_orders_segments_by_size():
    centroids = np.array(
        [[0.0, 0.0], [9.0, 0.0], [0.0, 1.0], [5.0, 5.0], [9.0, 1.0], [0.0, 9.0]]
    )
    segment_by_cluster = merge_clusters(
        centroids, np.array([5, 20, 5, 0, 20, 15]), segments=3
    )
    assert segment_by_cluster[[0, 1, 2, 4, 5]].tolist() == [2, 0, 2, 0, 1]


def test_feature_indices_do_not_collide(spark):
    answers_df = spark.range(10_000).selectExpr(
        "nullif(string(id), '0') AS country", "string(id) AS titles"
    )
    traits_df = answers_df.select(traits(["country"], ["titles"]))
    vectors = [
        row.features for row in fit_vocabulary(traits_df).transform(traits_df).collect()
    ]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(20_000)
    )
    assert all(vector.values.tolist() == [1, 1] for vector in vectors)


@pytest.mark.parametrize("batch", ["1", "3", "100"])
def test_traits_and_vectors_are_independent_of_arrow_batch_size(spark, batch):
    texts = [
        None,
        "",
        ";; ;",
        " Unset ;unset",
        "R; Go ;R",
        "\tGo;a=b",
        "Żuraw;z;\U0001f600;\uff21",
        "Go;R",
        None,
    ]
    rows = [
        (country, *pair)
        for country in ("Peru", None)
        for pair in zip(texts, texts[-1:] + texts)
    ]
    answers_df = spark.createDataFrame(
        rows, "country string, used string, asked string"
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch}):
        traits_df = answers_df.select("*", traits(["country"], ["used", "asked"]))
        vocabulary = fit_vocabulary(
            answers_df.where("used LIKE '%Go%'").select(traits([], ["used", "asked"]))
        )
        reference_model = CountVectorizerModel.from_vocabulary(
            vocabulary.names.to_pylist(), "traits", "expected"
        )
        direct_col = vocabulary.features_of(["used", "asked"])
        result = (
            reference_model.transform(vocabulary.transform(traits_df))
            .withColumn("direct", direct_col)
            .collect()
        )
    assert len(result) == len(rows)
    for row in result:
        raw_choices = {name: (row[name] or "").split(";") for name in ("used", "asked")}
        tokens = [
            f"{name}={choice}"
            for name, choices in raw_choices.items()
            for choice in clean_choices(choices)
        ]
        assert row.traits == sorted(
            [*tokens, "country=Peru" if row.country else "country"]
        )
        assert row.features == row.direct == row.expected


def test_rare_languages_have_rules_and_are_recommended(spark, tmp_path):
    def make_row(respondent, used, wanted):
        return make_response(
            respondent=respondent, **{LANGUAGES_USED: used, LANGUAGES_WANTED: wanted}
        )

    common = [make_row(1 + 5 * n, "Go", "C;R;Lua") for n in range(1, 2000)]
    rare = [
        make_row(1, "Go", "Rare 2;Rare 1"),
        *(make_row(2 + 5 * n, "Erlang", "Elixir") for n in range(5)),
    ]
    responses = [
        *common,
        *rare,
        make_row(5, "Go;C;R;Lua", None),
        make_row(10, "Erlang", None),
    ]
    recommendations_df = recommend_languages(
        spark, write_data_folder(tmp_path, responses)
    ).where("held_out")
    assert_same_rows(
        recommendations_df.select("respondent", "place", "language_name"),
        [
            (5, 1, "Rare 1"),
            (5, 2, "Rare 2"),
            (5, 3, "Elixir"),
            (10, 1, "Elixir"),
            (10, 2, "C"),
            (10, 3, "Lua"),
        ],
    )


def test_recommendations_are_ranked_by_sum_of_all_rule_scores(spark, tmp_path):
    train_pairs = [
        (source, f"{source} {n}") for source in ("Go", "C") for n in range(12)
    ] * 3
    train_pairs += [("Go", "Shared"), ("C", "Shared")] * 2
    # Ties are broken by popularity, even for languages that are rarely wanted.
    train_pairs += [
        ("Lua", "Less wanted"),
        ("Lua", "More wanted"),
        ("R", "More wanted"),
    ]
    held_out = {5: "Go;C", 10: "Lua", 15: "Go;C;R", 20: "Unheard-of;Shared;C 0"}
    answers = {1 + 5 * n: pair for n, pair in enumerate(train_pairs)}
    answers |= {respondent: (used, None) for respondent, used in held_out.items()}
    responses = [
        make_response(
            respondent=n, **{LANGUAGES_USED: source, LANGUAGES_WANTED: target}
        )
        for n, (source, target) in answers.items()
    ]

    pair_counts = Counter(train_pairs)
    source_counts = Counter(source for source, _ in train_pairs)
    target_counts = Counter(target for _, target in train_pairs)
    expected = []
    for respondent, (answer, _) in answers.items():
        used = answer.split(";")
        scores = {
            target: sum(
                10**6 * pair_counts[source, target] // (source_counts[source] + 10)
                for source in used
            )
            for target in target_counts
        }
        ranking = sorted(
            (-scores[target], -target_counts[target], target)
            for target in target_counts
            if target not in used
        )
        expected += [
            (respondent, rank, target)
            for rank, (*_, target) in enumerate(ranking[:3], 1)
        ]
    assert {(5, 1, "Shared"), (10, 1, "More wanted")} <= set(expected)
    recommendations_df = recommend_languages(
        spark, write_data_folder(tmp_path, responses)
    )
    assert_same_rows(
        recommendations_df.select("respondent", "place", "language_name"), expected
    )


@pytest.mark.parametrize(
    ("job", "question", "answer", "prediction"),
    [
        (impute_salaries, SALARY, 1234.0, ["predicted_salary"]),
        (predict_analytics_title, "titles", "Data or business analyst", ["score"]),
        (
            recommend_languages,
            LANGUAGES_WANTED,
            "Unheard-of",
            ["place", "language_name"],
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, small_dir, tmp_path, job, question, answer, prediction
):
    modified_dir = _copy_with_replaced_held_out_answers(
        small_dir, tmp_path, question, answer
    )
    before_df, after_df = (
        job(spark, path).select(*FORM_KEY, *prediction)
        for path in (small_dir, modified_dir)
    )
    assert_same_rows(after_df, before_df, tolerance=1e-9)


@pytest.mark.parametrize("respondents", [[5], [1], [1, 2, 3, 4, 5, 6]])
def test_models_handle_minimal_training_data(spark, tmp_path, respondents):
    answers = {
        "titles": "Designer",
        SALARY: 5e4,
        LANGUAGES_USED: "Go",
        LANGUAGES_WANTED: "Go;R",
    }
    input_dir = write_data_folder(
        tmp_path, [make_response(respondent=n, **answers) for n in respondents]
    )
    assert impute_salaries(spark, input_dir).where(
        "predicted_salary BETWEEN 1e3 AND 1e6"
    ).count() == len(respondents)
    assert predict_analytics_title(spark, input_dir).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(respondents)
    assert respondent_segments(spark, input_dir).where("segment = 0").count() == len(
        respondents
    )
    assert recommend_languages(spark, input_dir).count() == (
        0 if respondents == [5] else len(respondents)
    )


def test_write_in_coding_tolerates_typos_and_extra_words(spark, tmp_path):
    train_pairs = [
        ("number wizard", "Engineer, data"),
        ("senior pixel pusher", "Designer"),
    ] * 10
    unlabeled_texts = [
        "Senior NUMBR wizard!",
        "pixelpusher",
        "data enginer",
        "zookeeper",
    ]
    pairs = [*train_pairs, *((text, None) for text in unlabeled_texts)]
    responses = [
        make_response(respondent=n, written_title=text, titles=titles)
        for n, (text, titles) in enumerate(pairs)
    ]
    result_df = code_write_in_titles(spark, write_data_folder(tmp_path, responses))
    assert_same_rows(
        result_df.select(
            "written_title",
            "coded_title",
            "is_analytics",
            "responses",
            "added_analytics",
        ),
        [
            ("number wizard", "Engineer, data", True, 10, 0),
            ("senior pixel pusher", "Designer", False, 10, 0),
            ("Senior NUMBR wizard!", "Engineer, data", True, 1, 1),
            ("pixelpusher", "Designer", False, 1, 0),
            ("data enginer", "Engineer, data", True, 1, 1),
            ("zookeeper", None, False, 1, 0),
        ],
    )


def test_write_in_coding_matches_rare_titles_and_ignores_filler_words(spark, tmp_path):
    train_examples = {
        "back end": ("Programmer, server", 60),
        "pixels": ("Designer", 30),
        "testing": ("Tester", 10),
    }
    pairs = [
        (f"{filler} {text}", title)
        for text, (title, count) in train_examples.items()
        for filler in ["senior", "chief", "a"] * count
    ]
    pairs += (
        [(None, "Designer")] * 2000
        + [(None, "Engineer, data")] * 8
        + [(None, "ENGINEER,\tDATA")]
    )
    expected = {
        "Engineer, data": "Engineer, data",
        "Chief": None,
        "senior nurse": None,
        "chief pixel": "Designer",
    }
    pairs += [(text, None) for text in expected]
    responses = [
        make_response(respondent=n, written_title=text, titles=titles)
        for n, (text, titles) in enumerate(pairs)
    ]
    result = code_write_in_titles(
        spark, write_data_folder(tmp_path, responses)
    ).collect()
    assert {
        row.written_title: row.coded_title
        for row in result
        if row.written_title in expected
    } == expected


def test_write_in_counts_match_source_tables(spark, data_dir):
    write_in_counts = Counter(
        (wave.year, text)
        for wave in WAVES
        for row in read_table_rows(data_dir, responses_table(wave.year))
        if (text := row[wave.sources["written_title"]]) and text.strip(" ")
    )
    result_df = code_write_in_titles(spark, data_dir).select(
        "year", "written_title", "responses"
    )
    assert_same_rows(
        result_df, [(*key, count) for key, count in write_in_counts.items()]
    )


def test_coded_write_ins_predict_held_out_titles(spark, typical_dir, tmp_path):
    masked_dir = _copy_with_replaced_held_out_answers(
        typical_dir, tmp_path, "titles", None
    )
    labels_df = read_facts(
        spark, typical_dir, "year", "respondent", "written_title", "titles"
    )
    evaluation_df = labels_df.where(
        "respondent % 5 = 0 AND titles <> array('Unset')"
    ).join(code_write_in_titles(spark, masked_dir), ["year", "written_title"])
    assert (
        statistics.fmean(
            row.coded_title in row.titles for row in evaluation_df.collect()
        )
        >= 0.7
    )


def test_suggested_mapping_matches_previous_wave(spark, typical_dir):
    suggestions = suggest_wave_mapping(spark, typical_dir).collect()
    assert {
        row.question: row.column_name for row in suggestions if row.kind == "column"
    } == WAVE_2019.sources
    title_rows = [row for row in suggestions if row.question == "titles"]
    analytics_titles = {
        row.answer for row in title_rows if row.maps_to == "true" and row.responses > 1
    }
    assert analytics_titles == set(WAVE_2019.analytics_titles)
    assert [row.maps_to for row in suggestions if row.answer == "8"] == ["6-10 years"]


def test_suggested_mapping_handles_renamed_columns_and_answers(
    spark, small_dir, tmp_path
):
    wave_pdf = pq.read_table(table_path(small_dir, responses_table(2019))).to_pandas()
    wave_pdf["years_code_pro"] += " yrs"
    wave_pdf["dev_type"] = wave_pdf["dev_type"].str.replace(
        "Engineer, data", "Data engineer"
    )
    column_renames = {
        name: f"q{ordinal}" for ordinal, name in enumerate(wave_pdf.columns)
    }
    questions = read_table_rows(small_dir, questions_table(2019))
    questions_pdf = pd.DataFrame(
        [(f"q{row['ordinal']}", row["question_text"]) for row in questions]
    )
    archive = make_survey_zip(
        *(
            pdf.to_csv(index=False).encode()
            for pdf in (wave_pdf.rename(columns=column_renames), questions_pdf)
        )
    )
    for path in Path(small_dir).glob("survey_20*"):
        shutil.copyfile(path, tmp_path / path.name)
    write_table(
        tmp_path,
        DOWNLOADS_TABLE,
        DOWNLOAD_SCHEMA,
        [make_download(1, "survey_x_2021.zip", archive)],
    )

    suggestions = suggest_wave_mapping(spark, str(tmp_path), year=2021).collect()
    column_mapping = {
        row.question: row.column_name for row in suggestions if row.kind == "column"
    }
    assert column_mapping == {
        question: column_renames[name] for question, name in WAVE_2019.sources.items()
    }
    answer_mapping = {row.answer: row.maps_to for row in suggestions}
    assert [answer_mapping[text] for text in ("4 yrs", "13 yrs", "Data engineer")] == [
        "3-5 years",
        "10+ years",
        "true",
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_suggested_mapping_always_lists_every_question(spark, request, folder):
    suggestions = suggest_wave_mapping(spark, request.getfixturevalue(folder)).collect()
    assert sorted(
        row.question for row in suggestions if row.kind == "column"
    ) == sorted(COMMON_QUESTIONS)
