"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction and sampling.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages preserve extra
columns and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.llm.decontamination import drop_contaminated
from wavetally.llm.jobs import train_quality_model, compute_source_rates
from wavetally.llm.mixing import compute_document_sizes, mix_documents
from wavetally.llm.quality import filter_by_quality_score
from wavetally.llm.secret_scan import redact_secrets
from wavetally.llm.simhash import drop_near_duplicates
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on ``sf_dir``, including null and blank texts.

    Each row is scored on its text alone, so null ids and duplicate rows do not affect the result.
    """
    return filter_by_quality_score(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates are removed too, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Keeps all rows; those without secrets are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words; ``copy_no`` numbers the copies.

    Null sources form one group, null texts have zero words, and rows with the same id and text share a random draw.
    """
    return mix_documents(docs, compute_source_rates(compute_document_sizes(docs)))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is written to ``warehouse`` as the table ``corpus_<stage>`` and read back by the next stage.
    """
    sink = Warehouse(spark, warehouse)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = sink.replace(f"corpus_{name}", stage(spark, docs, sf_dir))
    return docs
