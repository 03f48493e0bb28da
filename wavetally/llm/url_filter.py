"""Apply host and path allow/block rules to pages without joining the pages to the rules.

Each URL expands to a few candidate keys: every combination of domain suffix and path prefix, limited to lengths that
occur in the rules. A Bloom filter cascade is built over the keys of all pages, which makes it exact for those keys,
and is broadcast so that each task can query it locally.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.cascade import bits_per_key, build_cascade, filter_member_keys
from wavetally.llm.frames import broadcast_model
from wavetally.llm.texts import whole_text
from wavetally.operators.choices import optimiser_barrier
from wavetally.sinks.warehouse import materialise

ALLOW, BLOCK = VERDICTS = ("allow", "block")

RULE_SCHEMA = "host string, path string, verdict string"

# Size limit for the cascade's first level, which dominates its total size. Enough for roughly ten million rules.
CASCADE_BYTES = 32 * 1024 * 1024

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    """Build a rule's lookup key. '#' is a safe delimiter because it never occurs in a URL's host or path."""
    return F.concat_ws("#", verdict, host, path)


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return all rule keys that could match ``host`` and ``path``, for the given label counts and path lengths."""
    labels = F.split("host", r"\.")
    counts = F.filter(
        F.lit(label_counts).cast("array<int>"), lambda count: count <= F.size(labels)
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    domains = F.transform(
        counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )
    prefixes = F.transform(lengths, lambda length: F.left("path", length))

    def build_domain_keys(domain: Column) -> Column:
        pairs = F.transform(
            prefixes,
            lambda path: F.array(
                *(_rule_key(F.lit(v), domain, path) for v in VERDICTS)
            ),
        )
        return F.flatten(pairs)

    return F.flatten(F.transform(domains, build_domain_keys))


def _rule_precedence(key: Column) -> Column:
    """Parse a rule key into a sortable struct in which a greater value means higher precedence."""
    verdict, host, path = (F.split(key, "#")[i] for i in range(3))
    lengths = F.length(F.concat(host, path)).alias("length"), F.length(host).alias(
        "host_length"
    )
    return F.struct(
        *lengths, verdict.alias("verdict"), F.concat(host, path).alias("rule")
    )


def _num_rule_shards(rule_count: int, universe_size: int, cascade_bytes: int) -> int:
    """Return the number of equal rule shards needed for each cascade's first level to fit in ``cascade_bytes``."""
    num_shards, shard_size = 1, rule_count
    while (
        shard_size > 1
        and shard_size * bits_per_key(shard_size, universe_size) > 8 * cascade_bytes
    ):
        num_shards += 1
        shard_size = math.ceil(rule_count / num_shards)
    return num_shards


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    cascade_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page's ``url``.

    A rule (``host``, ``path``, ``verdict`` of allow or block) matches its host and all subdomains if its path is a
    prefix of the URL's path. Precedence is longest rule, then longest host, then block. If no rule matches, ``rule``
    is null and the verdict is ``default``. Rule sets too large for ``cascade_bytes`` are sharded and applied
    sequentially.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule with a null path
    matches all paths; a rule with a null host or an unknown verdict is ignored. Rows with null or duplicate page ids
    are preserved.
    """
    host, path = (
        F.regexp_extract(whole_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    rules = rules.filter(F.col("host").isNotNull() & F.col("verdict").isin(*VERDICTS))
    rules = rules.select(
        "verdict",
        _lower_ascii(whole_text("host")).alias("host"),
        whole_text("path").alias("path"),
    )
    rules = materialise(rules.distinct())
    rule_count, label_counts, path_lengths = rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    rule_keys = rules.select(
        _rule_key(F.col("verdict"), F.col("host"), F.col("path")).alias("key")
    )

    keys = _candidate_rule_keys(label_counts, path_lengths)
    universe_size = urls.count() * len(VERDICTS) * len(label_counts) * len(path_lengths)
    num_shards = _num_rule_shards(rule_count, universe_size, cascade_bytes)
    matches = urls.withColumn("fitting", F.array().cast("array<string>"))
    for shard in range(num_shards):
        shard_keys = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_shards)) == shard
        )
        levels = build_cascade(
            shard_keys, urls.select(keys.alias("keys")), universe_size
        )
        cascade = broadcast_model(pages.sparkSession, levels)
        # Spark cannot plan a Python UDF whose argument contains a lambda, so these projections must not be collapsed.
        probed = matches.withColumn("keys", keys).select(
            "*", optimiser_barrier(listed=filter_member_keys(cascade, "keys"))
        )
        matches = probed.withColumn("fitting", F.concat("fitting", "listed")).drop(
            "keys", "listed"
        )
        if shard < num_shards - 1:
            matches = materialise(matches)
            cascade.destroy()
    return matches.withColumn(
        "best", F.array_max(F.transform("fitting", _rule_precedence))
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
