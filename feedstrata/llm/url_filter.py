"""URL filtering with allow and block rules, for rule lists of any size.

Reversing a host's labels gives it a prefix shared by all its subdomains: ``com.example.`` is a
prefix of ``com.example.www.``. One sorted prefix join finds the rule hosts that match each URL, and
a second finds, for each of those hosts, the rule paths that are prefixes of the URL's path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    try_element_at,
)

from feedstrata.llm.expressions import ascii_lower
from feedstrata.llm.prefix_join import join_matching_prefixes
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.storage.tables import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best-matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. Precedence goes to the longest host plus path, then the
    longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null rule path matches every path; rules without a host or a valid verdict are
    ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    Duplicate rows are kept, and each distinct host and path is evaluated once.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = coalesce(col("url"), lit(""))
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("page"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    join_keys = ["host", "path"]
    url_counts = materialize(parsed.groupBy(*join_keys).count(), "url-places")
    matched_rules = _resolve_rules(
        url_counts.select(*join_keys), _canonicalize_rules(rules)
    )
    joined = join_skewed_left(
        parsed,
        matched_rules,
        join_keys,
        [],
        hot=HotKeys.find(url_counts, join_keys, "count"),
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return joined.select("page.*", "host", "path", "rule", verdict)


def reverse_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; the last dot keeps ``examples.com`` apart."""
    return concat(_reverse_labels(host), lit("."))


def _reverse_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")


def _rule_key(host_key: Column, path: Column) -> Column:
    """Build a composite key, using a separator that cannot occur in a URL's host or path."""
    return concat(host_key, lit("#"), path)


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize the valid rules and deduplicate them by host and path."""
    host = ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    valid_rules = rules.filter(
        host.rlike(r"\A[^/?#]+\z") & col("verdict").isin(*VERDICTS)
    )
    return valid_rules.groupBy(
        reverse_host(host).alias("host_key"),
        _rule_key(reverse_host(host), path).alias("rule_key"),
        concat(host, path).alias("rule"),
    ).agg(F.max("verdict").alias("verdict"))


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each URL that matches a rule."""
    host_prefixes = rules.select(col("host_key").alias("prefix"))
    host_matches = join_matching_prefixes(
        urls, reverse_host(col("host")), host_prefixes
    )
    host_matches = host_matches.select(
        "host", "path", explode("stack").alias("host_key")
    )
    path_matches = join_matching_prefixes(
        materialize(host_matches, "url-hosts"),
        _rule_key(col("host_key"), col("path")),
        rules.select(col("rule_key").alias("prefix")),
    )
    longest_prefix = try_element_at("stack", lit(-1))
    precedence = struct(length(longest_prefix), length("host_key"))
    matches_by_url = path_matches.filter(size("stack") > 0).groupBy("host", "path")
    best_matches = materialize(
        matches_by_url.agg(max_by(longest_prefix, precedence).alias("rule_key")),
        "url-rules",
    )
    resolved = join_skewed_left(
        best_matches, rules.drop("host_key"), ["rule_key"], ["host", "path"]
    )
    return resolved.drop("rule_key")
