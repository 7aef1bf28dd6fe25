"""Allow or block pages by rules on their host and path.

A rule names a host and the beginning of a path.  It fits the host itself and
all its subdomains, if the page's path begins with the rule's.  Where several
rules fit, the one with the longest host decides, then the one with the longest
path; of an allow and a block rule for one place, the block rule.

The rules form one trie: first the labels of the host from the right, then the
segments of the path.  It is sent to every task, so its size has a bound;
longer rule lists are joined with the pages on the ends of their hosts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A trie of so many rules takes about 200 MB in each Python worker.
MOST_TRIE_RULES = 200_000

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class PathTrie:
    """Beginnings of paths by segment; only the last segment may be cut short."""

    def __init__(self):
        self.below: dict[str, PathTrie] = {}
        self.endings: dict[str, tuple[str, str]] = {}

    def add(self, path: str, entry: tuple[str, str]) -> None:
        node = self
        *whole, last = path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, PathTrie())
        node.endings[last] = entry

    def longest(self, path: str) -> tuple[str, str] | None:
        found, node = None, self
        for segment in path.split("/"):
            fitting = [e for e in node.endings if segment.startswith(e)]
            if fitting:
                found = node.endings[max(fitting, key=len)]
            node = node.below.get(segment)
            if node is None:
                break
        return found


class HostTrie:
    """Rules by the labels of their host, from the right."""

    def __init__(self, rules=()):
        self.below: dict[str, HostTrie] = {}
        self.paths: PathTrie | None = None
        for host, path, verdict in rules:
            node = self
            for label in reversed(host.split(".")):
                node = node.below.setdefault(label, HostTrie())
            node.paths = node.paths or PathTrie()
            node.paths.add(path, (host + path, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the rule that decides, or None."""
        found, node = None, self
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            found = node.paths and node.paths.longest(path) or found
        return found


def _by_trie(pages: DataFrame, rules: DataFrame) -> DataFrame:
    # Spark broadcasts what a function refers to.
    longest = HostTrie(tuple(r) for r in rules.collect()).longest

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([longest(h, p) or (None, None) for h, p in zip(hosts, paths)],
                            columns=["rule", "verdict"], dtype=object)

    decided = decide("host", "path")
    return pages.select("*", decided["rule"].alias("rule"), decided["verdict"].alias("verdict"))


def _by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("end"), F.col("path").alias("beginning"), "verdict")
    decided = (pages.select("host", "path").distinct().withColumn("end", F.explode(ends)).join(rules, "end")
               .where(F.startswith("path", "beginning")).groupBy("host", "path")
               .agg(F.max(F.struct(F.length("end"), F.length("beginning"),
                                   F.concat("end", "beginning").alias("rule"), "verdict")).alias("decided"))
               .select("host", "path", "decided.rule", "decided.verdict"))
    return pages.join(decided, ["host", "path"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               most_trie_rules: int = MOST_TRIE_RULES) -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` has ``url``; its other columns stay, but for those of the four
    names, which are replaced.  ``rules`` has ``host``, ``path`` and ``verdict``
    (allow or block); rules with a null are ignored.  ``rule`` is host and path
    of the deciding rule, or null if none fits; ``verdict`` is then ``default``.
    The host is what follows the first ``://``, with A to Z in lower case.  A
    url that is null or has no ``://`` has an empty host and path.  Repeated
    rows are judged each.
    """
    url = F.coalesce("url", F.lit(""))
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").na.drop()
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    parts = {"host": F.translate(F.regexp_extract(url, HOST, 1), UPPER, LOWER),
             "path": F.regexp_extract(url, PATH, 1)}
    pages = pages.drop("rule", "verdict").withColumns(parts)
    few = rules.limit(most_trie_rules + 1).count() <= most_trie_rules
    judged = (_by_trie if few else _by_join)(pages, rules)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
