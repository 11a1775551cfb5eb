"""URL allowlists and blocklists, matched by hashed lookup expressions using only built-in Spark functions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import enrich_by_key
from tillroll.operators.lookups import materialise_with_size, allow_skew_join
from tillroll.settings import SettingError

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TRAILING_DOT_AND_PORT_PATTERN = r"\.?(:[0-9]*)?\z"
_PREFIX_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for `classify_urls` from a small collection of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Classify each page's ``url`` against a rule table of any size with columns ``verdict``, ``host`` and ``path``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to block rules, then to the last rule in code point order. Each distinct address is expanded
    into host suffixes and path prefixes, limited to the label counts and path lengths found in the rules. These are
    joined to the rules on a four-byte SHA-256 prefix, and matches are verified against the full digest.

    By default, addresses are matched as written. With ``canonical``, user info, ports and a trailing dot in the host
    are stripped so they cannot bypass a rule, and an empty path is treated as ``/``. A verdict other than allow or
    block raises `SettingError`.

    Adds ``host`` (after the first ``://``, with A-Z lowercased), ``path`` (without query or fragment), ``rule`` (the
    selected rule's host and path) and ``verdict``. If no rule matches, ``rule`` is null and ``verdict`` is
    ``default``. A URL that is null or lacks ``://`` has an empty host and path. A rule without a path matches every
    path; one without a host or verdict is ignored. Rules are deduplicated, duplicate pages are preserved, and empty
    input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise SettingError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )
    rule_index = materialise_with_size(_index_rules(rules))
    invalid_verdict_expr = F.min(
        F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
    )
    depths, lengths, invalid_verdict = rule_index.rows.agg(
        F.collect_set("depth"), F.collect_set("length"), invalid_verdict_expr
    ).first()
    if invalid_verdict is not None:
        raise SettingError(
            f"A rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict}"
        )

    url = F.coalesce(F.col("url"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pages.withColumns({"host": host, "path": path})
    lookup_host, lookup_path = (
        _canonical_host_and_path() if canonical else (F.col("host"), F.col("path"))
    )
    address = F.struct(
        F.substring_index(lookup_host, ".", -max(depths, default=0)).alias("host"),
        F.substring(lookup_path, 1, max(lengths, default=0)).alias("path"),
    )
    suffixes = F.transform(
        _int_array_literal(depths),
        lambda n: F.call_function("substring_index", "key.host", F.lit("."), -n),
    )
    prefixes = F.transform(_int_array_literal(lengths), lambda n: F.left("key.path", n))
    candidates = (
        parsed_pages.select(address.alias("key"))
        .distinct()
        .withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .select("key", _hash_address(F.col("suffix"), F.col("prefix")).alias("sought"))
        .withColumn("hash_prefix", F.substring("sought", 1, _PREFIX_BYTES))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        candidates.join(rule_index.lookup(), "hash_prefix")
        .groupBy("key")
        .agg(
            F.max(F.when(F.col("sought") == F.col("digest"), precedence)).alias(
                "winner"
            )
        )
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "rule": match.winner.rule,
            "verdict": F.coalesce(match.winner.verdict, F.lit(default)),
        }

    return enrich_by_key(
        parsed_pages, address, allow_skew_join(best_matches), build_output_columns
    )


def _index_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .select(
            _hash_address(host, path).alias("digest"),
            F.concat(host, path).alias("rule"),
            "verdict",
            F.size(F.split(host, r"\.")).alias("depth"),
            F.length(path).alias("length"),
        )
        .distinct()
        .withColumn("hash_prefix", F.substring("digest", 1, _PREFIX_BYTES))
    )


def _canonical_host_and_path() -> tuple[Column, Column]:
    host = F.regexp_replace(
        F.substring_index("host", "@", -1), _TRAILING_DOT_AND_PORT_PATTERN, ""
    )
    return host, F.when(F.col("path") == "", "/").otherwise(F.col("path"))


def _hash_address(host: Column, path: Column) -> Column:
    """Hash the host and path with SHA-256, using ``?`` as the delimiter because neither can contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _int_array_literal(values: Iterable[int]) -> Column:
    return F.lit(sorted(values)).cast("array<int>")
