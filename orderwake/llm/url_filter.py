"""Match URLs against allow and block prefix rules using only Spark SQL functions.

The rule set may be far larger than memory. Tasks receive only its blocked Bloom filter, which rules out most URLs
map-side. The remaining candidates go through an exact hash join with the rules to remove false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.llm.bloom import (
    MAX_FILTER_BYTES,
    build_bloom_filter,
    might_contain,
    apply_bloom_filter,
)
from orderwake.llm.expressions import ascii_lower, let
from orderwake.llm.staging import salt, salted_lookup, stored
from orderwake.llm.tasks import text_or_empty

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = "allow",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every ``(page_id, url)`` row.

    ``rules`` has the columns ``host, path, verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, then the one with the longer host; for duplicate
    rules, ``block`` overrides ``allow``. Rule paths are normalised to start with a slash, except for null or empty
    paths, which match all paths. Rules without a host or verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and
    the verdict defaults to ``unlisted``. Duplicate rows and null ids are processed like any other row.
    """
    spark = pages.sparkSession
    normalised_rules = stored(_normalise_rules(rules))
    bloom = stored(build_bloom_filter(normalised_rules, max_filter_bytes))
    keys = _candidate_rule_keys(normalised_rules)

    url = text_or_empty("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The Bloom filter is only referenced in predicates, where Spark inlines it, so it is not copied into each row.
    with_bloom = urls.withColumn("words", bloom.scalar())
    is_candidate = F.exists(keys, lambda key: might_contain(F.col("words"), key))

    join_keys = ["host", "path", "salt"]
    candidates = with_bloom.where(is_candidate).select(
        *urls.columns, salt(spark, "page_id").alias("salt")
    )
    lookups = apply_bloom_filter(
        candidates.select(*join_keys, F.explode(keys).alias("key")), bloom
    ).distinct()
    matches = salted_lookup(
        lookups, normalised_rules.hint("shuffle_hash"), ["key"], join_keys
    ).where("verdict IS NOT NULL")
    precedence = F.struct(F.length("key"), -F.col("path_length"), "key", "verdict")
    best_matches = matches.groupBy(*join_keys).agg(F.max(precedence).alias("best"))
    resolved = candidates.join(best_matches, join_keys, "left").select(
        *urls.columns, "best.key", "best.verdict"
    )
    non_candidates = with_bloom.where(~is_candidate).select(*urls.columns)
    return resolved.unionByName(non_candidates, allowMissingColumns=True).select(
        *urls.columns,
        F.col("key").alias("rule"),
        F.coalesce("verdict", F.lit(unlisted)).alias("verdict"),
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Normalise the rules and deduplicate them by ``key``, the concatenation of host and path."""
    canonical = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        F.regexp_replace(text_or_empty("path"), "^(?=[^/])", "/").alias("path"),
        "verdict",
    ).where("host != '' AND verdict IS NOT NULL")
    return canonical.groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("verdict"),
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.length("path")).alias("path_length"),
    )


def _candidate_rule_keys(normalised_rules: DataFrame) -> Column:
    """Build candidate keys from ``host`` and ``path`` at the domain depths and path lengths the rules cover.

    The distinct path lengths are safe to collect: n of them require a rule set of n * n / 2 characters.
    """
    max_labels, path_lengths = normalised_rules.agg(
        F.max("labels"), F.collect_set("path_length")
    ).first()

    def build_keys(url: Column) -> Column:
        host, path = url["host"], url["path"]
        depths = F.sequence(
            F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels or 1))
        )
        lengths = F.filter(
            F.lit(sorted(path_lengths) or [0]), lambda length: length <= F.length(path)
        )

        def build_keys_at_depth(depth: Column) -> Column:
            host_suffix = F.call_function("substring_index", host, F.lit("."), -depth)
            return F.transform(
                lengths, lambda length: F.concat(host_suffix, F.left(path, length))
            )

        return F.flatten(F.transform(depths, build_keys_at_depth))

    return let(F.struct("host", "path"), build_keys)
