"""Test formatting and parsing functions against exact decimal arithmetic and Python's string methods."""

from collections import Counter
from functools import partial

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import (
    as_integer,
    as_number,
    clean_choices,
    dollar_label,
    in_cents,
)
from tests.helpers import assert_same_rows, run_reference_sql
from wavetally.functions.formats import all_decimals, two_decimals, usd_label
from wavetally.functions.lists import choices, holds_any, holds_only
from wavetally.functions.parsing import parse_as
from wavetally.functions.shares import rounded_percent
from wavetally.plans.facts import usd_salary_labels
from wavetally.session import create_local_dataframe
from wavetally.waves import SALARY

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
NEAR_ROUNDING_TIES = st.builds(
    lambda digits, exponent: float(f"{digits}5e{exponent}"),
    st.integers(-999, 999),
    st.integers(-9, 13),
)
AMOUNTS = st.lists(
    FINITE_FLOATS | NEAR_ROUNDING_TIES | st.floats(-1e16, 1e16),
    min_size=300,
    max_size=300,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def _apply_column_function(spark, function, values, data_type):
    df = create_local_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def test_usd_label_formats_known_values(spark):
    examples = {
        0.0: "$0",
        0.5: "$0.5",
        9.995: "$9.99",
        62250.0: "$62.2K",
        62350.0: "$62.4K",
        100000.0: "$100K",
        999499.99: "$999K",
        999500.0: "$1M",
        -45000.0: "$-45K",
        1e12: "$1T",
        9.995e14: None,
        None: None,
    }
    assert _apply_column_function(spark, usd_label, examples, "double") == list(
        examples.values()
    )


@HYPOTHESIS_SETTINGS
@given(AMOUNTS)
def test_usd_label_rounds_exact_float_value(spark, amounts):
    assert _apply_column_function(spark, usd_label, amounts, "double") == list(
        map(dollar_label, amounts)
    )


@HYPOTHESIS_SETTINGS
@given(AMOUNTS)
def test_two_decimals_rounds_shortest_decimal_representation(spark, amounts):
    assert _apply_column_function(spark, two_decimals, amounts, "double") == list(
        map(in_cents, amounts)
    )


def test_all_decimals_avoids_scientific_notation(spark):
    numbers = [0.0, 12.0, 1e7, 1 / 3, 1.5e-5, None]
    expected = ["0.0", "12.0", "10000000.0", "0.3333333333333333", "0.000015", None]
    assert _apply_column_function(spark, all_decimals, numbers, "double") == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([" ", " ", ";", "\t", "\n", "a", "Unset"])).map(
            "".join
        ),
        min_size=200,
    )
)
def test_choices_returns_distinct_trimmed_tokens(spark, texts):
    expected = [sorted(clean_choices(text.split(";"))) for text in texts]
    assert (
        list(map(sorted, _apply_column_function(spark, choices, texts, "string")))
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab; ", max_size=6), min_size=200))
def test_membership_checks_match_only_whole_tokens(spark, texts):
    targets = ["a", "ab"]
    matches = [
        [False] if text is None else [token in targets for token in text.split(";")]
        for text in texts
    ]
    assert _apply_column_function(
        spark, partial(holds_any, wanted=targets), texts, "string"
    ) == list(map(any, matches))
    assert _apply_column_function(
        spark, partial(holds_only, wanted=targets), texts, "string"
    ) == list(map(all, matches))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("019+-.eEd \n", max_size=6), min_size=300))
def test_parse_as_accepts_only_valid_numeric_strings(spark, texts):
    assert _apply_column_function(
        spark, partial(parse_as, target="double"), texts, "string"
    ) == list(map(as_number, texts))
    assert _apply_column_function(
        spark, partial(parse_as, target="bigint"), texts, "string"
    ) == list(map(as_integer, texts))


def test_percentages_round_half_up(spark):
    counts = [[201, 20_000], [1, 800], [1, 3], [0, 5], [10**12, 3 * 10**12], [0, 0]]
    percents = _apply_column_function(
        spark, lambda pair: rounded_percent(pair[0], pair[1]), counts, "array<bigint>"
    )
    assert percents == [1.01, 0.13, 33.33, 0.0, 33.33, None]


def test_salary_labels_match_reference(spark, data_dir):
    salary_counts = Counter(
        row[SALARY]
        for row in run_reference_sql(data_dir, "fct_all_responses")
        if row[SALARY] is not None
    )
    expected = [
        (salary, dollar_label(salary), count) for salary, count in salary_counts.items()
    ]
    assert_same_rows(usd_salary_labels(spark, data_dir), expected)
