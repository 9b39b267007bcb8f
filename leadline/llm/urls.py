"""Classify web pages by URL using allow/block rules, falling back to link-based host scores.

This module uses only built-in Spark functions.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from leadline.functions.columns import ColumnOrName
from leadline.llm.corpus import staged, unpack_row, pack_row
from leadline.llm.link_trust import compute_host_scores
from leadline.operators.lookup import lookup_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""
)


class Rule(NamedTuple):
    """A rule matching pages on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. A null URL, or one without ``://``, has an empty host and path.
    """
    return _ascii_lower(
        coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return edges from the ``host`` of each ``url`` to each ``target`` linked in its ``html``."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST_PATTERN)))
    links = pages.select(
        extract_host("url").alias("host"), explode(targets).alias("target")
    )
    return links.filter("host != ''").withColumn("target", _ascii_lower(col("target")))


def seeds_from_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Derive seeds (``host``, ``trusted``) from rules, for callers without their own seed lists.

    A host is blocked if rules block most of its pages, and trusted if they allow most of them.
    """
    return (
        _apply_rules(pages, rules)
        .filter("host != ''")
        .groupBy("host")
        .agg(
            expr("2 * count_if(verdict = 'allow') > count(*) AS allowed"),
            expr("2 * count_if(verdict = 'block') > count(*) AS blocked"),
        )
        .filter("allowed OR blocked")
        .selectExpr("host", "allowed AS trusted")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    threshold: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to each page.

    The longest matching rule determines the verdict, with ties going to the first. If none matches,
    a page is blocked if its host is a blocked seed, or if the host's ``distrust`` is at least both
    the threshold and its ``trust`` (see :func:`~leadline.llm.link_trust.compute_host_scores`). The
    scores are lower bounds: propagation stops once no verdict can change, or at the latest when
    they converge to within ``tolerance``, which should be far below the threshold.

    A page with a null or unparseable ``url`` is allowed, and a null ``html`` has no links. Every
    row is classified, including duplicates. Existing columns are preserved unless an added column
    has the same name. To mitigate skew, the pages of a large host are distributed across tasks by
    ``url``, and by ``page_id`` if present.
    """
    scores = compute_host_scores(
        extract_host_links(pages), seeds, damping, tolerance, threshold
    )
    blocked = (
        seeds.filter("NOT trusted").selectExpr("host", "true AS is_blocked").distinct()
    )
    hosts = staged(scores.join(blocked, "host", "left"))
    key_columns = (
        col("row")[name] for name in ("page_id", "url") if name in pages.columns
    )
    with_rules = _apply_rules(pages, rules).withColumn("page", xxhash64(*key_columns))
    scored = lookup_join(with_rules, hosts, ["host"], "left", spread_by="page")
    fallback_verdict = (
        f"if(is_blocked OR distrust >= greatest({threshold}, trust), 'block', 'allow')"
    )
    classified = scored.fillna(0.0, ["trust", "distrust"]).withColumn(
        "verdict", coalesce("verdict", expr(fallback_verdict))
    )
    return unpack_row(
        classified, "row", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pack each page into ``row`` and add its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(rule.fits(host, path), lit([rule.host + rule.path, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.select(
        pack_row(pages).alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
