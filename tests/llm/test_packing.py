"""Packing: tokens equal the tokenizer's own, sequences are gapless and nearly as few as possible."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import packing

SCHEMA = "doc_id long, text string, length string, item string"


def packed(spark, texts, **options):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in texts], SCHEMA)
    return packing.packed_documents(docs, **options)


def test_tokens_and_sequences(spark):
    # Texts made up for the test: other alphabets, apostrophes, odd white space, marks that look special.
    texts = [(1, "It's a test, isn't it?  Yes.\n\nGRÖSSE straße é ́x\tA b c"), (2, None), (3, ""), (4, "word " * 3000),
             (5, "<|endoftext|> 12345 \U0001f600 日本語"), (1, "a repeated id"), (6, "x" * 5000), (7, " \n ")]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    rows = packed(spark, texts, capacity=64).collect()
    found = {}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 64 and row.start == 64 * row.piece
        if row.doc_id != 1:
            found[row.doc_id] = found.get(row.doc_id, []) + ids
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts if i != 1}
    assert sum(row.doc_id == 1 and row.piece == 0 for row in rows) == 2
    sequences = {row.sequence_id: row.ids for row in packing.sequences(packed(spark, texts, capacity=64)).collect()}
    assert sum(map(len, sequences.values())) == 4 * sum(row.length for row in rows)
    assert max(map(len, sequences.values())) <= 4 * 64


@pytest.mark.parametrize("shard, excess", [(packing.SHARD, 0.02), (100, 0.05)])
def test_sequences_have_no_gaps_and_are_few(spark, monkeypatch, shard, excess):
    monkeypatch.setattr(packing, "SHARD", shard)
    lengths = np.random.default_rng(4).integers(1, 101, 1500)
    items = spark.createDataFrame([(i * 10, int(n)) for i, n in enumerate(lengths)], "item long, length long")
    places = packing.sequence_places(items, 100).join(items, "item").toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(places["item"]) == [i * 10 for i in range(1500)]
    assert (places["offset"] == places.groupby("sequence_id")["length"].cumsum() - places["length"]).all()
    filled = places.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 100 and len(filled) <= -(-lengths.sum() // 100) * (1 + excess) + 1


def test_breeding_never_gets_worse_and_keeps_all_items():
    rng = np.random.default_rng(8)
    lengths = rng.integers(20, 60, 300)
    first = packing.breed(lengths, [], 100, 1)
    later = packing.breed(lengths, first, 100, 2)
    assert packing.fitness(lengths, later[0]) >= packing.fitness(lengths, first[0])
    for bins in first + later:
        assert packing.fills(lengths, bins).max() <= 100 and packing.fills(lengths, bins).min() > 0
    by_length = packing.fit_best(lengths, np.argsort(-lengths, kind="stable"), np.zeros(300, dtype=int), [], 100)
    assert packing.fitness(lengths, later[0]) >= packing.fitness(lengths, by_length)


def test_no_documents(spark):
    assert packed(spark, []).count() == 0


@pytest.fixture(scope="module")
def word_tokens():
    with open(packing.default_tokenizer_file(), encoding="utf-8") as file:
        return packing.WordTokens(file.read())


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(packing.default_tokenizer_file())
    found.encode_special_tokens = True
    return found


@settings(max_examples=400, deadline=None)
@given(st.text() | st.text(alphabet="aZ'sStT.,!-_1 \n\t\u03a3\u0130\u0301\u00c9\u00df\u2019", max_size=40))
def test_same_ids_as_the_tokenizer(word_tokens, tokenizer, text):
    assert np.frombuffer(word_tokens.packed(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_remembered_words_are_bounded(word_tokens, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    first = [word_tokens.packed(f"some words {k} and more") for k in range(9)]
    assert len(word_tokens.known) + len(word_tokens.older) <= 2 * (3 + 5) and first[0] == word_tokens.packed("some words 0 and more")


def test_known_words_are_not_tokenized_again_before_punctuation(word_tokens, tokenizer, monkeypatch):
    word_tokens.packed("house größe , .")
    monkeypatch.setattr(word_tokens, "merge", None)
    assert np.frombuffer(word_tokens.packed("Größe, house."), "<u4").tolist() == tokenizer.encode("größe, house.").ids
