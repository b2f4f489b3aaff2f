"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    left,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from airtally.plans.groups import salted_join
from airtally.plans.staging import staged

VERDICTS = ("allow", "block")
MAX_RULE_LENGTH = 4096
BROADCAST_BYTES = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 96


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``verdict``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by the longer host, then in favour of ``block``. If no rule
    matches, the verdict is ``default``.

    Each URL is exploded into candidate host suffixes and path prefixes. These are joined to the
    rules on the first ``prefix_bytes`` of their SHA-256, then verified against the full digest.
    If the rules' estimated size exceeds ``broadcast_bytes``, a salted join replaces the broadcast.

    The host is the text between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z lower-cased.
    A URL that is null or has no ``://`` has an empty host and path. Rows are deduplicated on
    ``page_id`` (including nulls), host and path. A null rule path is treated as empty. Rules with
    no host, an unknown verdict, or a non-empty path that does not start with ``/`` never match.
    Other columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    valid_rules = staged(_valid_rules(rules))
    rule_stats = _collect_rule_stats(valid_rules)

    url = coalesce("url", lit(""))
    candidates = (
        pages.select(
            "page_id",
            _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .withColumn("suffix", explode_outer(_host_suffixes(rule_stats)))
        .withColumn("prefix", explode_outer(_path_prefixes(rule_stats)))
        .withColumn("digest", _digest(concat("suffix", "prefix")))
        .withColumn("short_digest", substring("digest", 1, prefix_bytes))
    )
    hashed_rules = valid_rules.select(
        substring(_digest(col("rule")), 1, prefix_bytes).alias("short_digest"),
        _digest(col("rule")).alias("rule_digest"),
        struct(F.length("rule"), F.length("host"), "verdict", "rule").alias(
            "precedence"
        ),
    )
    if (rule_stats.size or 0) <= broadcast_bytes:
        matches = candidates.join(broadcast(hashed_rules), "short_digest", "left")
    else:
        matches = salted_join(
            candidates,
            hashed_rules,
            ["short_digest"],
            spread_by=["page_id"],
            how="left",
        )

    best_match = F.max(when(col("digest") == col("rule_digest"), col("precedence")))
    return matches.groupBy("page_id", "host", "path").agg(
        best_match["rule"].alias("rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict"),
    )


def _valid_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate the rest by host and path."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter(host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)"))
        .filter(col("verdict").isin(*VERDICTS))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", concat("host", "path"))
    )


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rules' estimated size and their few distinct label counts and path lengths."""
    is_directory = col("path").endswith("/")
    rule_stats = rules.agg(
        collect_set(_host_label_count()).alias("depths"),
        collect_set(when(is_directory, F.length("path"))).alias("folder_lengths"),
        collect_set(when(~is_directory, F.length("path"))).alias("other_lengths"),
        F.max(F.length("rule")).alias("longest"),
        F.sum(octet_length("rule") + _RULE_OVERHEAD_BYTES).alias("size"),
    ).first()
    if (rule_stats.longest or 0) > MAX_RULE_LENGTH:
        raise ValueError(f"a rule is longer than {MAX_RULE_LENGTH} characters")
    return rule_stats


def _host_suffixes(rule_stats: Row) -> Column:
    depths = F.filter(
        _int_array_literal(rule_stats.depths),
        lambda depth: depth <= _host_label_count(),
    )
    return transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )


def _path_prefixes(rule_stats: Row) -> Column:
    lengths = array_union(
        F.filter(
            _int_array_literal(rule_stats.folder_lengths),
            lambda n: substring("path", n, 1) == "/",
        ),
        F.filter(
            _int_array_literal(rule_stats.other_lengths),
            lambda n: n <= F.length("path"),
        ),
    )
    return transform(lengths, lambda length: left("path", length))


def _int_array_literal(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")


def _host_label_count() -> Column:
    return F.length("host") - F.length(replace("host", lit("."))) + 1


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
