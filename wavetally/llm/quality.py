"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own features and on its neighbours' features and labels. A document's score is the
length-weighted mean of its lines' forward-backward marginals: the expected fraction of its text that is good.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.chain_crf import ChainBatch, fit_weights
from wavetally.llm.frames import expand_struct
from wavetally.llm.line_features import FEATURES, extract_line_features
from wavetally.llm.texts import lengths_to_offsets, make_text_udf
from wavetally.session import create_local_dataframe
from wavetally.sinks.warehouse import materialise

QUALITY_THRESHOLD = 0.7


def _extract_feature_arrays(texts: Sequence[str]) -> dict[str, pa.Array]:
    lines = extract_line_features(texts)
    return {
        "features": pa.ListArray.from_arrays(
            lines.text_offsets * len(FEATURES), lines.features.ravel()
        ),
        "lengths": pa.ListArray.from_arrays(lines.text_offsets, lines.lengths),
    }


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled documents in ``doc_id`` hash order and return their line features and labels."""
    valid_labels_df = labels.select("doc_id", F.col("quality").cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    matched_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels_df = F.broadcast(
        matched_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    features_udf = make_text_udf(
        _extract_feature_arrays, "features array<double>, lengths array<bigint>"
    )
    examples_df = documents.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    examples_df = examples_df.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        "quality",
        expand_struct(features_udf("text")),
    )
    return examples_df.filter(F.size("lengths") > 0).dropDuplicates(["draw"])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> np.ndarray:
    """Fit the CRF weights on ``documents`` and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    The model has only a few dozen weights, so it is fitted on a deterministic sample of complete labelled documents,
    limited to ``max_documents`` documents and ``max_lines`` lines in total. Null labels, null ids and blank texts
    are ignored, and an id with conflicting labels is treated as bad. With no training examples, the model
    classifies every non-blank text as good.
    """
    examples_df = materialise(
        _sample_training_examples(documents, labels, max_documents)
    )
    sample_keys, remaining_lines = [], max_lines
    for sample_key, line_count in (
        examples_df.select("draw", F.size("lengths"))
        .orderBy("draw")
        .take(max_documents)
    ):
        if line_count <= remaining_lines:
            sample_keys.append((sample_key,))
            remaining_lines -= line_count
    sample_keys_df = F.broadcast(
        create_local_dataframe(documents.sparkSession, sample_keys, "draw bigint")
    )
    sample = examples_df.join(sample_keys_df, "draw").toArrow().sort_by("draw")

    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    offsets = lengths_to_offsets(pc.list_value_length(sample["lengths"]).to_numpy())
    chains = ChainBatch(
        features, pc.list_flatten(sample["lengths"]).to_numpy(), offsets
    )
    return fit_weights(chains, sample["quality"].to_numpy())


def _predict_quality(weights: np.ndarray) -> Column:
    def predict_batch(texts: Sequence[str]) -> dict[str, Sequence]:
        lines = extract_line_features(texts)
        inference = ChainBatch(lines.features, lines.lengths, lines.text_offsets).infer(
            weights
        )
        bad_indices = np.flatnonzero(inference.marginals < 0.5)
        return {
            "score": inference.scores,
            "n_lines": np.diff(lines.text_offsets),
            "bad_lines": pa.ListArray.from_arrays(
                np.searchsorted(bad_indices, lines.text_offsets),
                lines.numbers[bad_indices],
            ),
        }

    return make_text_udf(
        predict_batch, "score double, n_lines bigint, bad_lines array<bigint>"
    )("text")


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score each row's full ``text`` and return ``doc_id``, ``score`` (0 to 1), ``n_lines`` and ``bad_lines``.

    ``bad_lines`` holds the zero-based numbers of lines that are more likely bad than good. Blank lines are not
    labelled or counted in ``n_lines``. Null and blank texts score 0. Null and duplicate ids get no special handling.
    """
    return documents.select("doc_id", expand_struct(_predict_quality(weights)))


def filter_by_quality_score(
    documents: DataFrame, weights: np.ndarray, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Null and blank texts are dropped."""
    return documents.filter(_predict_quality(weights)["score"] >= threshold)
