"""Incremental secret scanning across all file versions, without rescanning identical content.

Each version is content-addressed by the SHA-256 of its text, its *blob*. A ledger records the rule versions each blob
was scanned with and their findings. A run scans only the (blob, rule version) pairs missing from the ledger, appends
the results, and joins the findings back to all paths. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.llm.frames import document_key, join_documents, join_salted, join_texts
from wavetally.llm.spans import rewrite_documents
from wavetally.llm.texts import whole_text
from wavetally.session import create_local_dataframe
from wavetally.sinks.warehouse import COMPLETE_MARKER, Warehouse, materialise

REDACTED = "[REDACTED]"

# The ledger stores only positions, never the secrets themselves.
LEDGER_SCHEMA = "blob binary, scanned array<string>, findings array<struct<rule_version:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost non-overlapping matches of a Java regex ``pattern``.

    The pattern must not produce empty matches. A match is dropped if its capture ``group`` has fewer than
    ``min_length`` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields. Changing the rule makes the next run rescan all blobs with it."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan. Appending one at a time would be quadratic."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda value, index: value + F.zeroifnull(F.get(acc, index - offset))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size(values)))), values, add_shifted
    )


def _find_rule_matches(text: Column, rule: Rule, is_pending: Column) -> Column:
    """Return the spans matched by ``rule``.

    Spark does not report match positions, so they are derived from the cumulative lengths of gaps and matches.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    segment_lengths = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    candidates = F.arrays_zip(
        matches.alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("secret"),
        _prefix_sums(segment_lengths).alias("end"),
    )
    spans = F.transform(
        F.filter(
            candidates, lambda candidate: F.length(candidate.secret) >= rule.min_length
        ),
        lambda candidate: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (candidate.end - F.length(candidate.match)).alias("start"),
            candidate.end.alias("end"),
        ),
    )
    return F.when(is_pending & text.rlike(rule.pattern), spans).otherwise(F.array())


def read_ledger(ledger: Warehouse) -> DataFrame:
    """Read the entries of all completed scans, ignoring partial output from interrupted runs."""
    markers = filesystem.glob_paths(
        ledger.spark, ledger.root, f"scan_*/{COMPLETE_MARKER}"
    )
    if not markers:
        return create_local_dataframe(ledger.spark, [], LEDGER_SCHEMA)
    return ledger.spark.read.schema(LEDGER_SCHEMA).parquet(
        *(marker.rpartition("/")[0] for marker in markers)
    )


def _version_key() -> Column:
    """Return the join key for fetching texts. It includes the path so that a heavily duplicated blob is not a hot key."""
    return F.xxhash64("path", "blob")


def _find_pending_versions(
    paths_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one ``version_key`` per blob with pending rules. ``due`` holds their indices in ``rules``."""
    scanned_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("scanned")).alias("scanned")
    )
    blobs_df = paths_df.groupBy("blob").agg(F.min(_version_key()).alias("version_key"))
    scanned_rules = F.coalesce("scanned", F.array())
    pending_rules = F.array(
        *(
            F.when(~F.array_contains(scanned_rules, rule.version), index)
            for index, rule in enumerate(rules)
        )
    )
    pending_df = blobs_df.join(scanned_df, "blob", "left").select(
        "version_key", F.array_compact(pending_rules).alias("due")
    )
    return pending_df.filter(F.size("due") > 0)


def _fetch_pending_texts(
    hashed_df: DataFrame, paths_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Return ``blob``, ``text`` and pending rules (``due``) for the versions in ``pending_df``, which must not be empty.

    On the first scan or after a rule change, most versions have the same pending rules. In that case only the
    exceptions are joined, so the remaining texts are scanned without a shuffle.
    """
    texts_df = hashed_df.select("blob", "text", _version_key().alias("version_key"))
    most_common_rules, count = (
        pending_df.groupBy("due").count().orderBy(F.desc("count")).first()
    )
    if 2 * count <= paths_df.count():
        return join_texts(texts_df, pending_df, ["version_key"])
    default_rules = F.lit(most_common_rules)
    versions_df = paths_df.select(_version_key().alias("version_key")).unionByName(
        pending_df, allowMissingColumns=True
    )
    pending_rules = F.sort_array(F.array_distinct(F.flatten(F.collect_set("due"))))
    exceptions_df = materialise(
        versions_df.groupBy("version_key")
        .agg(pending_rules.alias("due"))
        .filter(F.col("due") != default_rules)
    )
    joined_df = join_texts(texts_df, exceptions_df, ["version_key"], "left")
    return joined_df.withColumn("due", F.coalesce("due", default_rules)).filter(
        F.size("due") > 0
    )


def _scan_pending_texts(
    pending_texts_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan each text with its pending rules and return the new ledger entries."""
    rule_versions = F.lit([rule.version for rule in rules])
    findings = (
        _find_rule_matches(F.col("text"), rule, F.array_contains("due", index))
        for index, rule in enumerate(rules)
    )
    scanned_rules = F.transform("due", lambda index: rule_versions[index])
    return pending_texts_df.select(
        "blob", scanned_rules.alias("scanned"), F.concat(*findings).alias("findings")
    )


def _findings_by_blob(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Group the findings of the current rules by blob, omitting blobs with no findings."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    findings_df = (
        ledger_df.select("blob", F.inline("findings"))
        .withColumn("place", rule_position)
        .filter("place > 0")
    )
    rule_kinds = F.lit([rule.kind for rule in rules])
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "place", "end"))),
        lambda finding: F.struct(
            F.get(rule_kinds, finding.place - 1).alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        ),
    )
    return findings_df.groupBy("blob").agg(sorted_findings.alias("findings"))


def scan_versions(
    versions: DataFrame,
    path: Column,
    rules: Sequence[Rule] = RULES,
    ledger: str | None = None,
) -> DataFrame:
    """Scan the ``text`` column of ``versions`` and return ``path``, ``blob`` and ``findings`` for each row.

    ``path`` identifies a version, either as an id or as a struct of repository, commit and file. Each finding has a
    ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by start, then by rule order.
    ``ledger`` is the directory that persists scan results across runs; a new one is used by default.

    A null text is treated as the empty blob and has no findings. Null and duplicate paths get no special handling.
    """
    warehouse = Warehouse(versions.sparkSession, ledger)
    hashed_df = versions.select(path.alias("path"), whole_text().alias("text"))
    hashed_df = hashed_df.withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths_df = materialise(hashed_df.drop("text"))
    pending_df = materialise(
        _find_pending_versions(paths_df, read_ledger(warehouse), rules)
    )
    if not pending_df.isEmpty():
        warehouse.replace(
            f"scan_{uuid.uuid4().hex}",
            _scan_pending_texts(
                _fetch_pending_texts(hashed_df, paths_df, pending_df), rules
            ),
        )
    findings_df = join_salted(
        paths_df,
        _findings_by_blob(read_ledger(warehouse), rules),
        "blob",
        "path",
        "left",
    )
    return findings_df.select(
        "path", "blob", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, ledger: str | None = None
) -> DataFrame:
    """Replace every secret in ``documents`` with ``REDACTED``, preserving all rows and columns.

    Overlapping or adjacent findings are merged into one replacement. Null texts and texts without findings are unchanged.
    """
    findings_df = scan_versions(
        documents, F.struct(*document_key()), rules, ledger
    ).filter(F.size("findings") > 0)
    spans_df = materialise(
        findings_df.select("path.*", F.col("findings").alias("spans")).distinct()
    )
    return rewrite_documents(join_documents(documents, spans_df, "left"), REDACTED)
