"""Allow and block lists for urls, looked up in a tree of host labels and path segments.

Host labels are stored from the last one backwards (`org`, `example`), so one walk from the
root meets every rule that fits the host or a parent domain. Each host node holds a tree of
path segments. The deepest host with a fitting path wins, then the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rule takes about 1 kB in the tree; more rules than this are joined by host instead.
MAX_TREE_RULES = 200_000


@dataclass(frozen=True)
class UrlRule:
    """`host` and its subdomains, for paths that begin with `path` (which begins with `/`)."""

    host: str
    path: str
    allow: bool


class RuleTree:
    """Longest-match lookup. Of an allow and a block rule for the same place, block wins."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self.hosts: dict = {"paths": {}, "labels": {}}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.split(".")):
                node = node["labels"].setdefault(label, {"paths": {}, "labels": {}})
            *whole, last = rule.path.split("/")[1:]
            paths = node["paths"]
            for segment in whole:
                paths = paths.setdefault("below", {}).setdefault(segment, {})
            ends = paths.setdefault("ends", {})
            if last not in ends or ends[last].allow:
                ends[last] = rule

    def match(self, host: str, path: str) -> UrlRule | None:
        """The rule that decides for a url, or None."""
        best, node = None, self.hosts
        if not path.startswith("/"):
            return None
        for label in reversed(host.split(".")):
            node = node["labels"].get(label)
            if node is None:
                break
            best = _match_path(node["paths"], path.split("/")[1:]) or best
        return best


def _match_path(node: dict, segments: list[str]) -> UrlRule | None:
    """Whole segments lead down; the end of a rule is a beginning of the next segment."""
    best = None
    for segment in segments:
        ends = node.get("ends", {})
        best = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), best)
        node = node.get("below", {}).get(segment)
        if node is None:
            break
    return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a url without `://`."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _by_tree(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    tree = pages.sparkSession.sparkContext.broadcast(RuleTree(rules))

    @F.pandas_udf("rule string, allow boolean")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [tree.value.match(host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame(
            [(r.host + r.path, r.allow) if r else (None, None) for r in found], columns=["rule", "allow"]
        )

    return pages.withColumn("decision", decide("host", "path"))


def _by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The same decision for any number of rules: each distinct url part meets the rules of
    its own host and parent domains, at most one host for each of its labels."""
    parts = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = parts.withColumn("rule_host", F.explode(above)).join(
        rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "allow"), "rule_host"
    )
    depth = F.struct(F.size(F.split("rule_host", r"\.")), F.length("rule_path"), ~F.col("allow"))
    best = (
        fits.filter(F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "allow"), depth).alias("decision"))
    )
    return pages.join(best, ["host", "path"], "left")


def filter_urls(
    pages: DataFrame, rules: list[UrlRule] | DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Decide for every url of `pages`: id, host, path, rule (null if none fits), verdict.

    `rules` is a list, or a table (host, path, allow) for lists of any length; a table of up
    to MAX_TREE_RULES rows is broadcast as a tree. Urls that no rule fits, null and malformed
    ones included, get `default`.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if isinstance(rules, DataFrame):
        rows = rules.limit(MAX_TREE_RULES + 1).collect()
        known = None if len(rows) > MAX_TREE_RULES else [UrlRule(r.host, r.path, r.allow) for r in rows]
    else:
        known = rules
    decided = _by_join(parts, rules) if known is None else _by_tree(parts, known)
    verdict = F.when(F.col("decision.allow"), "allow").when(~F.col("decision.allow"), "block").otherwise(default)
    return decided.select(id_col, "host", "path", F.col("decision.rule").alias("rule"), verdict.alias("verdict"))
