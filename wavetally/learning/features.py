"""Feature engineering: one example per form, split by respondent, with answers encoded as a sparse binary vector."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wavetally.functions.lists import SEPARATOR, UNSET
from wavetally.operators.ordering import deduplicate_forms
from wavetally.session import register_pickle_by_value
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_answers
from wavetally.waves import FORM_KEY

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Every fifth respondent is held out with all their forms, so a resubmission cannot leak into training.
HOLDOUT_MODULUS = 5

# A model has one weight per distinct answer and is loaded by every task. Choice questions offer a few hundred
# answers, so exceeding this limit means free text was parsed as a choice, which is an error.
MAX_VOCABULARY_SIZE = 1_000_000

# Spark ML estimators require an iteration limit. With this value, only the convergence tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1

BACKGROUND_COLUMNS = (
    "year",
    "years_professional_experience",
    "education_level",
    "employment_status",
    "company_size",
    "student",
)


def read_examples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated forms with their key, the requested answer columns and a ``held_out`` flag."""
    answers = read_answers(spark, data_dir, *dict.fromkeys([*FORM_KEY, *columns]))
    return deduplicate_forms(answers).withColumn(
        "held_out", F.col("respondent") % HOLDOUT_MODULUS == 0
    )


def _tokenize_multi_select(name: str, answers: pa.Array) -> pa.ListArray:
    """Split multi-select ``answers`` into ``name=option`` tokens. Empty and unset options become null."""
    answers = answers.dictionary_encode()
    split_answers = pc.split_pattern(answers.dictionary, SEPARATOR)
    encoded = split_answers.flatten().dictionary_encode()
    options = pc.ascii_trim(encoded.dictionary, " ")
    tokens = pc.binary_replace_slice(options, 0, 0, f"{name}=")
    tokens = pc.if_else(pc.is_in(options, pa.array(["", UNSET])), None, tokens)
    token_lists = pa.ListArray.from_arrays(
        split_answers.offsets, pa.DictionaryArray.from_arrays(encoded.indices, tokens)
    )
    return token_lists.take(answers.indices)


def _encode_feature_indices(
    vocabulary: pa.Array, parts: Sequence[pa.ListArray]
) -> pa.ListArray:
    """Return the sorted, distinct ``vocabulary`` indices of each row's tokens across all ``parts``."""

    def pack_coordinates(part: pa.ListArray) -> np.ndarray:
        """Pack each in-vocabulary token into an int64: row index in the high 32 bits, feature index in the low 32."""
        encoded = part.flatten().dictionary_encode()
        indices = (
            pc.index_in(encoded.dictionary, vocabulary)
            .fill_null(-1)
            .to_numpy()[encoded.indices.to_numpy()]
        )
        return (pc.list_parent_indices(part).to_numpy() << 32 | indices)[indices >= 0]

    packed = np.sort(
        np.concatenate([pack_coordinates(part) for part in parts]), kind="stable"
    )
    packed = packed[np.diff(packed, prepend=-1) > 0]
    offsets = np.searchsorted(packed, np.arange(len(parts[0]) + 1) << 32)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), packed.astype(np.int32))


def _merge_sorted_tokens(parts: Sequence[pa.ListArray]) -> pa.ListArray:
    tokens = pa.concat_arrays(
        part.flatten().dictionary_encode().dictionary for part in parts
    )
    vocabulary = tokens.drop_null().unique().sort()
    indices = _encode_feature_indices(vocabulary, parts)
    return pa.ListArray.from_arrays(indices.offsets, vocabulary.take(indices.values))


def _apply_token_udf(
    combine: Callable[[Sequence[pa.ListArray]], pa.Array],
    return_type: DataType | str,
    tokens: Column,
    list_columns: Sequence[str],
) -> Column:
    """Apply ``combine`` in an Arrow UDF to ``tokens`` and the tokenized multi-select ``list_columns``.

    Each option is trimmed, prefixed and looked up once per batch rather than once per row.
    """

    @F.arrow_udf(return_type)
    def combine_tokens(token_lists: pa.Array, *answers: pa.Array) -> pa.Array:
        return combine(
            [token_lists, *map(_tokenize_multi_select, list_columns, answers)]
        )

    return combine_tokens(
        tokens.cast("array<string>"), *map(F.make_valid_utf8, list_columns)
    )


def traits(single_choice_columns: Sequence[str], list_columns: Sequence[str]) -> Column:
    """Build the ``traits`` column: a sorted array with a ``question=answer`` token per answer and selected option.

    An unanswered single-choice question produces a token containing only the question name.
    """
    single_tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), F.make_valid_utf8(F.col(name).cast("string")))
            for name in single_choice_columns
        )
    )
    tokens = (
        _apply_token_udf(
            _merge_sorted_tokens, "array<string>", single_tokens, list_columns
        )
        if list_columns
        else F.sort_array(single_tokens)
    )
    return tokens.alias("traits")


@dataclass(frozen=True)
class Vocabulary:
    """Token ``names`` ordered by their index in the ``features`` vector. Out-of-vocabulary tokens are ignored."""

    names: pa.Array

    def _vectors(self, parts: Sequence[pa.ListArray]) -> pa.StructArray:
        indices = _encode_feature_indices(self.names, parts)
        ones = pa.ListArray.from_arrays(indices.offsets, np.ones(len(indices.values)))
        sparse_type_tags = np.zeros(len(indices), np.int8)
        sizes = np.full(len(indices), len(self.names), np.int32)
        return pa.StructArray.from_arrays(
            [sparse_type_tags, sizes, indices, ones], VectorUDT.sqlType().names
        )

    def transform(self, forms: DataFrame) -> DataFrame:
        """Add a ``features`` vector that encodes each form's ``traits``."""
        features = _apply_token_udf(self._vectors, VectorUDT(), F.col("traits"), [])
        return forms.select(
            "*",
            features.alias(
                "features", metadata={"ml_attr": {"num_attrs": len(self.names)}}
            ),
        )

    def features_of(self, list_columns: Sequence[str]) -> Column:
        """Vectorise the options selected in ``list_columns`` without building an intermediate ``traits`` column."""
        return _apply_token_udf(self._vectors, VectorUDT(), F.array(), list_columns)


def fit_vocabulary(forms: DataFrame) -> Vocabulary:
    """Fit a vocabulary that assigns a feature index to every distinct token in the ``traits`` column."""
    token_counts = (
        forms.select(F.explode("traits").alias("trait"))
        .groupBy("trait")
        .count()
        .take(MAX_VOCABULARY_SIZE + 1)
    )
    if len(token_counts) > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"The forms have over {MAX_VOCABULARY_SIZE} distinct answers; look for free text in choice questions."
        )
    token_counts.sort(key=lambda row: (-row["count"], row.trait))
    return Vocabulary(pa.array([row.trait for row in token_counts], pa.string()))


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Write a single row of holdout metrics to the warehouse and log it."""
    log.info("%s: %s", name, warehouse.replace(name, metrics).first().asDict())
