"""Phrases and anagram sentences against a plain recursive search; words and names are made up for the test."""

from __future__ import annotations

from collections import Counter

from quarry.plans import spelling

WORDS = ["no", "No", "on", "a", "I'm", "ma", "mano", "Ä", "ab", "ab", "", None, "x y", "o", "n", "on-a", "ña", "tab", "bat"]
NAMES = ["Mano", "mano ", "Anna", "m an", "Ä ab", "zzz", "", " ", "I'm on", "nonono", "tab bat", "on-a"]


def plain_sentences(rest, words, take):
    if not rest:
        return [""]
    return [f"{word} {tail}".strip() for word in words if word and (left := take(rest, word)) is not None for tail in plain_sentences(left, words, take)]


def without_letters(rest, word):
    left = Counter(rest)
    left.subtract(word.lower())
    return None if min(left.values()) < 0 else "".join(left.elements())


def test_anagrams_of_names(spark):
    names = spark.createDataFrame([(name,) for name in NAMES + [None]], "name string")
    words = spark.createDataFrame([(word,) for word in WORDS], "word string")
    expected = [(name, sentence) for name in NAMES for sentence in
                plain_sentences("".join(name.lower().split()), set(WORDS) - {None}, without_letters) if sentence]
    got = [tuple(row) for row in spelling.anagram_sentences(names, words).collect()]
    assert sorted(got) == sorted(expected) and ("nonono", "no on No") in got and ("on-a", "on-a") in got


def test_phrases_for_digits(spark):
    digits = ["6266", "66", "26", "1", "666666", "2"]
    code = lambda word: "".join("22233344455566677778889999"[ord(c) - 65] for c in word.upper())
    typed = {word for word in WORDS if word and word.isascii() and word.isalpha()}
    after = lambda rest, word: rest[len(word):] if rest.startswith(code(word)) else None
    expected = [(one, phrase) for one in digits for phrase in plain_sentences(one, typed, after)]
    got = spelling.digit_phrases(spark.createDataFrame([(one,) for one in digits], "digits string"),
                                 spark.createDataFrame([(word,) for word in WORDS], "word string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) != []


def test_nothing_to_spell_with(spark):
    words, none = spark.createDataFrame([("ab",)], "word string"), spark.createDataFrame([], "word string")
    digits, names = spark.createDataFrame([("22",)], "digits string"), spark.createDataFrame([("ab",)], "name string")
    assert spelling.digit_phrases(digits, none).count() == spelling.anagram_sentences(names, none).count() == 0
    assert spelling.digit_phrases(digits.limit(0), words).count() == spelling.anagram_sentences(names.limit(0), words).count() == 0
