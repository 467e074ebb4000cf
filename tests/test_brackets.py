"""Brackets without a partner against one stack over the whole text; all lines are made up for the test."""

from __future__ import annotations

import random

import pytest

from quarry.plans.brackets import brackets_without_partner


def plain_search(lines):
    """One stack per text, over distinct lines in order."""
    alone, stacks = set(), {}
    for source, line_id, value in sorted(set(lines), key=lambda line: line[1]):
        stack = stacks.setdefault(source, [])
        for pos, ch in enumerate(value or ""):
            if ch == "(":
                stack.append((source, line_id, pos, ch))
            elif ch == ")":
                if stack:
                    stack.pop()
                else:
                    alone.add((source, line_id, pos, ch))
    return alone.union(*stacks.values())


@pytest.mark.parametrize("weights", [(5, 5), (6, 4), (4, 6)])
def test_texts_over_many_chunks(spark, weights):
    rng = random.Random(sum(w * 10 ** k for k, w in enumerate(weights)))
    lines = [(rng.choice(["a", "a", "b", None]), line_id, "".join(rng.choices("()é𝄞", (*weights, 2, 1), k=rng.randrange(9))))
             for line_id in range(-60, 240)]
    lines += lines[:20] + [("a", 900, None), ("c", 901, ""), ("d", 902, ")("), ("e", 903, "(" * 3000), ("e", 990, ")" * 2999)]
    df = spark.createDataFrame(lines, "source string, line_id long, value string")
    for width in (7, None):
        got = [tuple(row) for row in brackets_without_partner(df, width).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_search(lines)


def test_no_lines(spark):
    assert brackets_without_partner(spark.createDataFrame([], "source string, line_id long, value string")).count() == 0
