"""Jobs that run the corpus operators on the tables in a data directory and report one row per document or page.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm import mixing
from wavetally.llm.decontamination import find_contamination
from wavetally.llm.fingerprints import fingerprint
from wavetally.llm.language import fit_language_filters, identify_languages
from wavetally.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from wavetally.llm.repeats import remove_repeated_passages
from wavetally.llm.secret_scan import BASE_RULES, scan_versions
from wavetally.llm.simhash import find_near_duplicate_groups
from wavetally.llm.spans import total_length
from wavetally.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from wavetally.llm.warc_reader import build_catalogue, read_warc
from wavetally.llm.warc_writer import write_warc
from wavetally.session import create_local_dataframe
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_table

# Mixture weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

# Default (host, path, verdict) rules, used when no rules table is specified.
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# DuckDB reference queries for two of the reports, which the tests use to validate the Spark results.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, NULL AS doc_id, text FROM benchmark
    UNION ALL SELECT false, NULL, doc_id, text FROM documents
), split AS (
    SELECT is_item, item_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
        unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words) WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item
"""

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(repr, SITE_RULES))})
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def _is_held_out() -> Column:
    """Flag a quarter of the ids as a holdout set, excluded from training and used to measure model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _filter_findings_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("findings", lambda finding: finding.kind.isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        ),
        ",",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate the secrets in every document.

    ``spans`` lists all findings as kind:start:end, and ``base_sha256`` hashes the findings of the three base rules.
    Pass a ``ledger`` directory to make later runs incremental, scanning only new texts and changed rules.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_versions(
        read_table(spark, data_dir, "documents"), F.col("doc_id"), ledger=ledger
    ).select(
        F.col("path").alias("doc_id"),
        *(
            F.size(_filter_findings_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_findings(_filter_findings_by_kind(base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the documents outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    filters = fit_language_filters(documents.filter(~_is_held_out()))
    return identify_languages(documents, filters).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, and predict 1 for those that meet ``QUALITY_THRESHOLD``."""
    return score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out(),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_lines",
        F.size("bad_lines").cast("bigint").alias("n_bad_lines"),
    )


def compute_source_rates(document_sizes: DataFrame) -> DataFrame:
    """Compute sampling rates and seeds that rebalance the sources to ``SOURCE_WEIGHTS``, preserving the total size."""
    weighted_sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(document_sizes), SOURCE_WEIGHTS
    )
    return mixing.with_best_seed(
        mixing.compute_sampling_rates(weighted_sources), document_sizes
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of copies and words sampled from each document, with its source's size and target."""
    document_sizes = mixing.compute_document_sizes(
        read_table(spark, data_dir, "documents")
    )
    sampled_words = (F.col("row.size") * F.col("copies")).alias("taken")
    sampled = mixing.with_copy_counts(
        document_sizes, compute_source_rates(document_sizes), F.col("lot")
    )
    return sampled.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and how many benchmark items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return a catalogue entry for each page.

    ``archive_dir`` is a new directory for the archives; by default they are written under the warehouse root.
    """
    output_dir = archive_dir or f"{Warehouse(spark).root}/archives"
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return build_catalogue(read_warc(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report how much text is duplicated."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeat"),
        total_length(F.col("repeated")).alias("repeated_chars"),
        total_length(F.col("removed")).alias("removed_chars"),
        "text",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polynomial fingerprint of each document's full text."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Allow or block each page based on its URL.

    ``rules_table`` names a table in ``data_dir`` with the columns host, path and verdict.
    """
    rules = (
        read_table(spark, data_dir, rules_table)
        if rules_table
        else create_local_dataframe(spark, SITE_RULES, RULE_SCHEMA)
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)
