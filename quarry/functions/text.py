"""String expressions: tokenizing, code points, signatures and keypad codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone keypad letters and the digit each maps to (2 ABC, 3 DEF, 4 GHI,
# 5 JKL, 6 MNO, 7 PQRS, 8 TUV, 9 WXYZ), aligned character by character.
KEYPAD_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYPAD_DIGITS = "22233344455566677778889999"


def split_on_space(value: Column) -> Column:
    """Tokens of a line split at every single space, JVM ``String.split(" ")`` style.

    An empty line gives one empty token; trailing empty tokens are dropped (so
    a line of only spaces gives none); leading and inner empty tokens stay.
    Spark's own ``rtrim`` removes only U+0020, which is exactly what dropping
    trailing empty tokens amounts to.
    """
    stripped = F.rtrim(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(value == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def trim_control(token: Column) -> Column:
    """Remove characters U+0000 to U+0020 (tabs included) from both ends."""
    return F.regexp_replace(token, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def code_points(value: Column) -> Column:
    """The string as an array of one-code-point strings (a surrogate pair is one)."""
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def whitespace_words(value: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.filter(F.split(value, r"\s+"), lambda w: w != "")


def char_signature(word: Column) -> Column:
    """Lower-cased code points sorted by code point and joined: the anagram key."""
    return F.array_join(F.array_sort(code_points(F.lower(word))), "")


def is_ascii_word(word: Column) -> Column:
    return word.rlike("^[A-Za-z]+$")


def keypad_code(word: Column) -> Column:
    """Digits that spell an ASCII-letter word on a phone keypad."""
    return F.translate(F.upper(word), KEYPAD_LETTERS, KEYPAD_DIGITS)


def count_of(chars: Column, c: Column) -> Column:
    return F.size(F.filter(chars, lambda x: x == c))


def multiset_contains(big: Column, small: Column) -> Column:
    """Whether every character of ``small`` occurs in ``big`` at least as often."""
    return F.forall(F.array_distinct(small), lambda c: count_of(small, c) <= count_of(big, c))


def multiset_remainder(big_sorted: Column, small: Column) -> Column:
    """``big`` minus ``small`` as sorted code points joined (``big`` already sorted)."""
    return F.array_join(F.flatten(F.transform(
        F.array_distinct(big_sorted),
        lambda c: F.array_repeat(c, F.greatest(count_of(big_sorted, c) - count_of(small, c), F.lit(0))))), "")


def code_point_length(text: Column) -> Column:
    """Number of Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(text)
