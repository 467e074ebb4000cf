"""Text expressions against plain-Python definitions on random odd strings
(made-up text with spaces, tabs, brackets, accents and emoji)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import char_signature, code_points, split_on_space, trim_control

ALPHABET = st.sampled_from([" ", " ", "\t", "a", "B", "ß", "é", "(", ")", ".", "\U0001F600", "-", "'"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def java_split_space(s: str) -> list[str]:
    """String.split(" "): an empty string gives [""], trailing empty tokens are dropped."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def balance(s: str) -> tuple[int, int]:
    depth = closes = 0
    for ch in s:
        if ch == "(":
            depth += 1
        elif ch == ")":
            if depth:
                depth -= 1
            else:
                closes += 1
    return depth, closes


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokens_trim_signature(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, value string")
    rows = df.select("value", split_on_space(F.col("value")).alias("toks"),
                     F.transform(split_on_space(F.col("value")), trim_control).alias("trimmed"),
                     F.size(code_points(F.col("value"))).alias("n"),
                     char_signature(F.col("value")).alias("sig")).collect()
    for r in rows:
        s = r["value"]
        assert r["toks"] == java_split_space(s)
        assert r["trimmed"] == [t.strip("".join(chr(c) for c in range(33))) for t in java_split_space(s)]
        assert r["n"] == len(s)
        assert r["sig"] == "".join(sorted(s.lower()))
