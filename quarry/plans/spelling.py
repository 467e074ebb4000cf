"""Phrases and sentences of dictionary words that spell a digit string or a name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import char_signature, code_points, is_ascii_word, keypad_code
from quarry.operators.spelling import sentences
from quarry.plans.text import contained_words, dictionary, typed_digits, unique_lines
from quarry.sources.tables import read_table

#: White space of any alphabet.
SPACE = r"[\s\p{Z}\x85]+"


def digit_phrases(digits: DataFrame, words: DataFrame) -> DataFrame:
    """``digits`` and ``phrase`` for every sequence of words whose keypad codes, joined, are the digits."""
    coded = dictionary(words).where(is_ascii_word(F.col("word"))).withColumn("code", keypad_code(F.col("word")))
    codes = coded.select("code").distinct()
    longest = codes.agg(F.max(F.length("code"))).first()[0] or 0

    def take_word(rests: DataFrame) -> DataFrame:
        sizes = F.sequence(F.lit(1), F.least(F.length("rest"), F.lit(max(longest, 1))))
        heads = rests.select("rest", F.explode(F.transform(sizes, lambda n: F.substring("rest", F.lit(1), n))).alias("code"))
        return heads.join(codes, "code").withColumn("next", F.expr("substring(rest, length(code) + 1)"))

    found = sentences(digits.select(F.col("digits").alias("rest")), take_word, coded)
    return found.select(F.col("rest").alias("digits"), F.col("sentence").alias("phrase"))


def anagram_sentences(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name`` and ``sentence`` for every sequence of words with exactly the name's letters.

    All characters but white space are letters here, whatever their case. Words with the same
    letters are taken as one until the sentences are listed.
    """
    signed = dictionary(words).where("word != ''").withColumn("code", char_signature(F.col("word")))
    codes = signed.select(F.col("code").alias("word")).distinct().withColumn("wchars", code_points(F.col("word")))

    def take_word(rests: DataFrame) -> DataFrame:
        found = contained_words(rests.select(F.col("rest").alias("probe"), code_points(F.col("rest")).alias("pchars")), codes)
        return found.select(F.col("probe").alias("rest"), F.col("word").alias("code"), F.col("remainder").alias("next"))

    letters = names.withColumn("rest", char_signature(F.regexp_replace("name", SPACE, "")))
    return letters.join(sentences(letters, take_word, signed), "rest").select("name", "sentence")


def keypad_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Phrases for the digits that the words of the received text are typed with."""
    lines = unique_lines(read_table(spark, base, "text_lines"))
    return digit_phrases(typed_digits(lines), read_table(spark, base, "words"))


def name_anagrams(spark: SparkSession, base: str) -> DataFrame:
    """Sentences that are anagrams of account holders' first names."""
    trimmed = F.regexp_replace("first_name", f"^{SPACE}|{SPACE}$", "")
    names = read_table(spark, base, "accounts").select(trimmed.alias("name")).where("name is not null").distinct()
    return anagram_sentences(names, read_table(spark, base, "words"))


# DuckDB statement over views named text_lines and words.
KEYPAD_PHRASES_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT word, translate(upper(word), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '22233344455566677778889999') AS code
                     FROM words WHERE regexp_full_match(word, '[A-Za-z]+')),
typed AS (SELECT DISTINCT translate(upper(w), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '22233344455566677778889999') AS digits
          FROM text_lines t, unnest(regexp_split_to_array(value, '\\s+')) u(w) WHERE regexp_full_match(w, '[A-Za-z]+')),
walk AS (SELECT digits, digits AS rest, '' AS phrase FROM typed
         UNION ALL
         SELECT digits, substr(rest, length(code) + 1), phrase || ' ' || word FROM walk JOIN d ON starts_with(rest, code) WHERE rest <> '')
SELECT digits, substr(phrase, 2) AS phrase FROM walk WHERE rest = ''
"""
