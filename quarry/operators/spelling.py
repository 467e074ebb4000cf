"""All ways to spell strings with words, found by joins over what is left of them.

A string from which a word has been taken leaves a rest, which is shared by all strings
and word orders that lead to it. First the steps from rest to rest are collected, each
rest once. Then the sentences are listed from the end: those that leave nothing come
first, and each round puts a word before them. A rest that no words can finish is never
part of a sentence, however many steps lead to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import materialize


def steps_between_rests(starts: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rest``, ``code`` and ``next`` for every step that can be made from the strings in ``starts``.

    ``step`` takes a table of rests and returns their steps; ``next`` must be shorter than ``rest``.
    """
    frontier, found = materialize(starts.select("rest").where("rest != ''").distinct())
    seen, steps = frontier, []
    while found or not steps:
        taken, _ = materialize(step(frontier).select("rest", "code", "next"))
        steps.append(taken)
        frontier, found = materialize(taken.select(F.col("next").alias("rest")).where("rest != ''").distinct().join(seen, "rest", "left_anti"))
        seen = seen.union(frontier)
    return reduce(DataFrame.union, steps)


def sentences(starts: DataFrame, step: Callable[[DataFrame], DataFrame], words: DataFrame) -> DataFrame:
    """``rest`` and ``sentence`` for every sequence of words that uses up a string in ``starts``.

    ``words`` has every ``word`` with its ``code``. One round per word of the longest sentence.
    """
    steps = steps_between_rests(starts, step)
    listed, found = materialize(steps.where("next = ''").join(words, "code").select("rest", F.col("word").alias("sentence")))
    lengths = [listed]
    while found:
        tails = listed.select(F.col("rest").alias("next"), F.col("sentence").alias("tail"))
        listed, found = materialize(steps.join(tails, "next").join(words, "code").select("rest", F.concat_ws(" ", "word", "tail").alias("sentence")))
        lengths.append(listed)
    return reduce(DataFrame.union, lengths).join(starts.select("rest").distinct(), "rest", "left_semi")
