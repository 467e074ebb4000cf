"""Text operators against plain versions, exact round trips and held-out accuracy. All texts,
credentials and chats are made up for the tests."""

from __future__ import annotations

import os
import re
from functools import cache

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, chat_format, language_id, quality, secret_scan, url_filter
from quarry.llm.automaton import Rule, compile_rules
from tests.conftest import data_root

ODD_TEXTS = [None, "", " \n\t", "a", "é" * 70_000, "word " * 30_000, "ok \x00 ퟿ 𝒳"]
MACHINE = compile_rules(secret_scan.SECRET_RULES)


def plain_search(text):
    hits = [(m.start(), k, rule.name, m.end()) for k, rule in enumerate(secret_scan.SECRET_RULES)
            for m in re.finditer(rule.pattern, text, re.IGNORECASE | re.ASCII if rule.ignore_case else 0)
            if len(m[rule.group]) >= rule.min_length]
    return [(name, start, end) for start, _, name, end in sorted(hits)]


SECRET_PARTS = ["token", "SECRET", "passwd", "api_key", "=", ":", " ", "'", '"', "abc", "AKIA", "ABCDEFGH12345678", "é",
                "0123456789abcdef", "ghp_", "eyJ", ".", "a" * 30, "\n", "-----BEGIN ", "PRIVATE KEY-----", "xoxb-"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(SECRET_PARTS), max_size=14).map("".join))
def test_automaton_finds_what_each_expression_finds(text):
    assert secret_scan.find_secrets(MACHINE, text) == plain_search(text)


@pytest.mark.parametrize("pattern", ["a(b|c)*d", "x{2,3}y?z", "[^a-c]q+", r"\x41\.{2}", "(?:ab|a)c{3}"])
def test_expression_syntax(pattern):
    machine = compile_rules((Rule("only", pattern),))
    for text in (b"abcbd xxyz xxxz dqq A.. abccc accc", b"", b"\n" * 5, b"ad" * 4):
        assert [hit[:2] for hit in machine.scan(text)] == [m.span() for m in re.finditer(pattern.encode(), text)]


def test_masking_keeps_rows_and_clean_texts(spark):
    rows = [(k, text, 5) for k, text in enumerate([*ODD_TEXTS, "my token=abcdef123 and", "my token=abc"])]
    got = {r.doc_id: r.text for r in secret_scan.mask_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert got == {**{k: text for k, text, _ in rows}, len(ODD_TEXTS): "my [SECRET] and"}


@pytest.mark.parametrize("end", ["\n", "\r\n", "\\n", "\n  "])
@pytest.mark.parametrize("fields", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]])
@pytest.mark.parametrize("closed", [True, False])
def test_masking_leaves_nothing_of_a_private_key(end, fields, closed):
    # The key is made up for the test.
    lines = ["-----BEGIN RSA PRIVATE KEY-----", *fields, *["MIIEmadeUp+/" * 5] * 3, "Zm9v=="]
    key = end.join(lines + ["-----END RSA PRIVATE KEY-----"] * closed)
    assert secret_scan.mask_secrets(MACHINE, f"before {key}\n(after it) é", "[SECRET]") == "before [SECRET]\n(after it) é"
    header = "-----BEGIN PRIVATE KEY-----"
    assert secret_scan.mask_secrets(MACHINE, f"{header} is a header", "[SECRET]") == "[SECRET] is a header"


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.org/x"), ("allow", "a.org/x"), ("block", "org/very/long/")]
    cases = {"http://www.Example.NET/en/1?q": "example.net/en/", "http://example.net/end": "net/", "http://example.net": None,
             "http://xnet/": None, "http://a.org/xyz": "a.org/x", "http://a.org/very/long/1": "org/very/long/", "no address": None,
             "": None, None: None, "http://net/a#b": "net/"}
    df = spark.createDataFrame([(url, "x") for url in cases], "url string, Rule string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(df, rules).collect()}
    verdicts = {"example.net/en/": "allow", None: "allow"}
    assert got == {url: (rule, verdicts.get(rule, "block")) for url, rule in cases.items()}


@cache
def rank_encoding():
    with open(byte_bpe.default_rank_file(), "rb") as lines:
        return byte_bpe.build_encoding(lines.read())


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="ab '\n\t é1.s𝒳", max_size=80), st.integers(1, 20))
def test_pieces_give_the_same_tokens(text, size):
    encoding = rank_encoding()
    assert [i for piece in byte_bpe.pieces(text, size) for i in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)


def test_tokens_decode_to_the_text(spark):
    df = spark.createDataFrame([(k, text) for k, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    codec = byte_bpe.BytePairCodec(spark)
    rows = (byte_bpe.encode_documents(df).withColumn("back", codec.decode(F.col("ids")))
            .withColumn("array", byte_bpe.token_array(F.col("ids"))).collect())
    for row in rows:
        assert bytes(row.back).decode() == (ODD_TEXTS[row.doc_id] or "")
        assert row.array == np.frombuffer(bytes(row.ids), "<u4").tolist() and len(row.array) == row.n_tokens


def plain_repeats(words, size=8):
    windows = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
    return len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(size)})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "\n", "c#"]), max_size=40).map(" ".join))
def test_measures(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    assert quality.measure(text)[:5] == (len(words), sum(map(len, words)), text.count("#"),
                                         sum(line in lines[:k] for k, line in enumerate(lines)), plain_repeats(words))


def test_cutoffs_spare_good_documents():
    assert quality.rejects_few(0, 300, 0.01, 0.05) and not quality.rejects_few(0, 298, 0.01, 0.05)
    assert quality.choose_cutoff([(3.0, 0, 5), (2.0, 0, 9), (1.0, 0, 9), (0.5, 90, 99)], 1000, 0.01, 0.01) == 2.0
    assert quality.choose_cutoff([(3.0, 0, 5)], 10, 0.01, 0.01) is None


def test_quality_keeps_good_and_drops_symbol_junk(spark):
    good, junk = " ".join(f"w{k}" for k in range(30)), " ".join(f"w{k}###$$$" for k in range(30))
    rows = [(k, junk if k % 5 == 0 else good, "en") for k in range(3000)] + [(3000, None, None), (3001, "", "en"), (3002, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(3000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()}
    assert kept == {k for k in range(3000) if k % 5} | {3002}
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 3001


def test_measuring_takes_few_texts_at_once(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    measured = docs.select("doc_id", quality.measures(docs.text).alias("m"))
    plan = measured._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan  # Arrow batches hold thousands of texts
    assert [tuple(row.m) for row in measured.orderBy("doc_id").collect()] == [quality.measure("some words"), quality.measure(None)]


def test_small_languages_share_cutoffs_and_labels_count_once(spark):
    good, junk = " ".join(f"w{k}" for k in range(30)), " ".join(f"w{k}###$$$" for k in range(30))
    rows = [(k, junk if k % 5 == 0 else good, f"l{k % 4}", k, True) for k in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, m long, kept boolean")
    labels = [(k, int(k % 5 > 0)) for k in range(1600)]
    kept = quality.keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert sorted(map(tuple, kept.collect())) == [row for row in rows if row[0] % 5]
    few = spark.createDataFrame(labels[:500] * 4, "doc_id long, quality int")  # too few to prove anything, however often repeated
    assert quality.keep_good_documents(docs, few).count() == 1600


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, languages: (texts, languages))
    rows = [(k, f"text {k}", f"l{k % 130}" if k < 1000 else "hot") for k in range(9000)]
    monkeypatch.setattr(language_id, "WINDOWS_PER_LANGUAGE", 500)
    _, languages = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(set(languages)) == 131 and languages.count("hot") == 500 and len(languages) == 1500


@given(st.lists(st.sampled_from(["<", "|", "\\", "role|>", "end|>", "</s>", "[INST]", "[", "ok"]), max_size=12).map("".join))
def test_chat_escapes_are_reversible(text):
    formatted, loss = chat_format.format_turns([("user", text), ("assistant", text)])
    assert chat_format.read_turns(formatted) == [("user", text), ("assistant", text)]
    (start, end), = loss
    assert chat_format.unescape(formatted[start:end]) == text
    assert not any(control in chat_format.escape(text) for control in chat_format.CONTROL_STRINGS)


def test_chat_layouts(spark):
    records = {'{"prompt":"p","completion":null,"id":3}': ("completion", [("user", "p"), ("assistant", "")]),
               '{"conversations":[{"from":"human","value":"h"},{"from":"gpt","value":"g"}]}': ("dialogue", [("user", "h"), ("assistant", "g")]),
               '{"messages":[{"role":"tool","content":"t"}]}': ("messages", [("tool", "t")]),
               '{"other":1}': (None, None), "no json": (None, None), None: (None, None)}
    df = chat_format.format_chats(spark.createDataFrame([(k, r) for k, r in enumerate(records)], "layout int, record string"))
    got = df.select("layout", chat_format.turns_of(F.col("formatted")).alias("turns")).collect()
    assert [(r.layout, r.turns and [tuple(t) for t in r.turns]) for r in got] == list(records.values())


def test_language_accuracy_on_held_out_texts():
    rows = duckdb.sql(f"SELECT text, lang FROM '{os.path.join(data_root(), 'sf0.01', 'documents.parquet')}' ORDER BY doc_id").fetchall()
    learned, held_out = rows[::2], rows[1::2]
    net = language_id.train([text[:256] for text, _ in learned], [lang for _, lang in learned], epochs=12)
    found = list(language_id.classify(net, [text for text, _ in held_out]))
    assert np.mean([lang == true for (lang, _), (_, true) in zip(found, held_out)]) > 0.95
    assert list(language_id.classify(net, [None, "", "12 !?"])) == [("und", 0.0)] * 3
