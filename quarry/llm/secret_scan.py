"""Finding and masking credentials in whole texts.

All rules run as one automaton over a text's UTF-8 bytes (see
:mod:`quarry.llm.automaton`); offsets are returned in characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import automaton
from quarry.llm.automaton import Automaton, Rule, compile_rules
from quarry.sources.tables import read_table
from quarry.worker import ship_module

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: A private key up to its END line. Without one it ends with the last line of key text: lines of 16 or
#: more base64 characters, perhaps after header fields, and one shorter line. Line ends may be escaped.
KEY_GAP = r"""(?:[\x20\t\r\n>"']|\\[nr])+"""
KEY_FIELD = r"(?:\r|\\r)?(?:\n|\\n)[\x20\t]*[A-Za-z-]+:[^\r\n\\]*"
KEY_LINES = f"(?:{KEY_FIELD})*(?:{KEY_GAP}[A-Za-z0-9+/=]{{16,}})+(?:{KEY_GAP}[A-Za-z0-9+/=]+)?"
PRIVATE_KEY = ("-----BEGIN [A-Z ]*PRIVATE KEY-----"
               f"(?:[^-]*(?:-[^-]+)*-----END [A-Z ]*PRIVATE KEY-----|{KEY_LINES})?")

#: Assigned credentials, cloud access keys and long hexadecimal keys, then well-known token formats.
SECRET_RULES = (
    Rule("assign", ASSIGNMENT, group=2, min_length=6, ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("pem", PRIVATE_KEY),
    Rule("forge", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", min_length=15),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(rules: Automaton, text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, end exclusive, by start, then in the order of the rules."""
    data = text.encode("utf-8")
    hits = rules.scan(data)
    if len(data) == len(text):
        return [(rules.rules[number].name, start, end) for start, end, number in hits]
    places, byte, char = {}, 0, 0
    for place in sorted({place for hit in hits for place in hit[:2]}):
        char += len(data[byte:place].decode("utf-8", "replace"))
        places[place], byte = char, place
    return [(rules.rules[number].name, places[start], places[end]) for start, end, number in hits]


def mask_secrets(rules: Automaton, text: str, mask: str) -> str:
    """Replace every secret by ``mask``; overlapping ones become one."""
    kept, last = [], 0
    for _, start, end in find_secrets(rules, text):
        if start >= last:
            kept += [text[last:start], mask]
        last = max(last, end)
    return "".join(kept) + text[last:]


def _scanner(machine: Automaton, work: Callable) -> Callable:
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if text is None else work(machine, text) for text in texts], dtype=object)
    return scan


def _as_rows(machine: Automaton, text: str) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(machine, text)]


class SecretScanner:
    """Column builders for one set of rules, compiled on the driver and sent
    with the tasks (at most :data:`quarry.llm.automaton.MAX_STATES` states)."""

    def __init__(self, rules: tuple[Rule, ...] = SECRET_RULES, mask: str = "[SECRET]"):
        ship_module(automaton.__name__)
        ship_module(__name__)
        machine = compile_rules(tuple(rules))
        self._spans = F.pandas_udf(_scanner(machine, _as_rows), SPANS)
        self._mask = F.pandas_udf(_scanner(machine, lambda m, text: mask_secrets(m, text, mask)), "string")

    def spans(self, text: Column) -> Column:
        """All secrets of a text as (kind, start, end) in characters; null for null."""
        return self._spans(text)

    def masked(self, text: Column) -> Column:
        """The text with its secrets replaced; unchanged without any, null for null."""
        return self._mask(text)


def mask_documents(docs: DataFrame) -> DataFrame:
    """Mask the secrets in ``text`` and set ``n_chars`` anew; all rows and columns stay."""
    text = SecretScanner().masked(F.col("text"))
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds secrets, with counts of the three basic kinds.

    A null text counts as empty. ``base_sha256`` digests the spans of the basic
    kinds; ``spans`` lists those of all kinds, as ``kind:start:end``.
    """
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", SecretScanner().spans(F.coalesce("text", F.lit(""))).alias("found"))
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts,
                        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
