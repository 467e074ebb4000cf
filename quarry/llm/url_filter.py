"""Allow and block lists over page addresses.

A rule names a host and the beginning of a path, written as one string such as
``example.net/en/``. It fits an address on that host or any of its subdomains
whose path starts with the rule's path. Of several fitting rules the longest
wins, whether it allows or blocks.

The rules form one trie: first over host labels from the right (``net``,
``example``), then over path segments. Looking up an address walks its own
labels and segments, so the time does not depend on the number of rules. The
trie is broadcast; :data:`MAX_RULES` bounds its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.worker import ship_module

#: Largest number of rules that is broadcast (a few hundred bytes each).
MAX_RULES = 1_000_000

#: The rules applied to crawled pages: (verdict, host and path).
PAGE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class UrlTrie:
    """``hosts`` and ``segments`` hold the steps (node, label) -> node; ``ends``
    holds for a node the rules whose last, unfinished segment starts there."""

    hosts: dict[tuple[int, str], int] = field(default_factory=dict)
    segments: dict[tuple[int, str], int] = field(default_factory=dict)
    ends: dict[int, dict[str, tuple[str, str]]] = field(default_factory=dict)
    nodes: int = 1

    def _step(self, steps: dict[tuple[int, str], int], node: int, label: str) -> int:
        if (node, label) not in steps:
            steps[node, label] = self.nodes
            self.nodes += 1
        return steps[node, label]

    def add(self, verdict: str, rule: str) -> None:
        host, slash, path = rule.partition("/")
        node = 0
        for label in reversed(host.split(".") if host else []):
            node = self._step(self.hosts, node, label)
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = self._step(self.segments, node, segment)
        known = self.ends.setdefault(node, {})
        if known.get(last, ("", ""))[1] != "block":
            known[last] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict; of equally long ones, that of the longer host."""
        best, segments, node = None, path.split("/"), 0
        for label in [None, *reversed(host.split(".") if host else [])]:
            if label is not None:
                node = self.hosts.get((node, label))
                if node is None:
                    break
            at = node
            for segment in segments:
                for start, hit in self.ends.get(at, {}).items():
                    if segment.startswith(start) and (best is None or len(hit[0]) >= len(best[0])):
                        best = hit
                at = self.segments.get((at, segment))
                if at is None:
                    break
        return best


def build_trie(rules: Iterable[tuple[str, str]]) -> UrlTrie:
    """A trie of (verdict, rule) pairs. A rule given with both verdicts blocks."""
    trie = UrlTrie()
    for n, (verdict, rule) in enumerate(rules, 1):
        if n > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules cannot be broadcast")
        trie.add(verdict, rule)
    return trie


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z
    in lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where :func:`host_of` finds no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _finder(trie) -> Callable:
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        rules = UrlTrie(*trie.value)
        for hosts, paths in batches:
            hits = [rules.find(host, path) or (None, None) for host, path in zip(hosts, paths)]
            yield pd.DataFrame(hits, columns=["rule", "verdict"], dtype=object)
    return find


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the address in ``url``.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, also for
    null, empty and unreadable addresses. Columns of these four names are replaced;
    all rows and other columns stay.
    """
    ship_module(__name__)
    trie = build_trie(rules)
    steps = df.sparkSession.sparkContext.broadcast((trie.hosts, trie.segments, trie.ends, trie.nodes))
    find = F.pandas_udf(_finder(steps), "rule string, verdict string")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    found = df.select(*others, host.alias("host"), path.alias("path")).withColumn("_hit", find("host", "path"))
    return (found.withColumn("rule", F.col("_hit.rule"))
            .withColumn("verdict", F.coalesce("_hit.verdict", F.lit(default))).drop("_hit"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page may be used, by :data:`PAGE_RULES`."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
