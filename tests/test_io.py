"""Sources, sinks and standalone jobs: round trips in fresh folders and failures
on bad input. Posts, lines and postings here are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import posts, qa, records, survey
from quarry.sources.tables import SCHEMAS


def _write_table(spark, folder, name, rows):
    pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).toArrow(), os.path.join(folder, f"{name}.parquet"))


def test_accounts_json_parses_back(spark, odd_dir):
    rows = records.accounts_json(spark, odd_dir).collect()
    raw = {r["account"]: r for r in spark.read.parquet(os.path.join(odd_dir, "accounts.parquet")).collect()}
    assert len(rows) == len(raw)
    for r in rows:
        obj = json.loads(r["json"])
        src = raw[r["account"]]
        assert set(obj) == {"account", "group_id", "first_name", "address", "phone_numbers", "opened_at"}
        assert obj["account"] == src["account"] and obj["group_id"] == src["group_id"]
        assert obj["first_name"] == src["first_name"]
        if src["address"] is None:
            assert obj["address"] is None
        else:
            assert obj["address"] == src["address"].asDict()
        assert obj["phone_numbers"] == [p.asDict() for p in src["phone_numbers"]]
        if src["opened_at"] is None:
            assert obj["opened_at"] is None
        else:
            assert obj["opened_at"].endswith("Z") and obj["opened_at"][:19] == src["opened_at"].strftime("%Y-%m-%dT%H:%M:%S")


def test_posts_json_escapes_everything(spark):
    folder = tempfile.mkdtemp(prefix="quarry-posts-")
    # made-up posts with quotes, backslashes, control characters and emoji
    texts = ['say "hi"', "back\\slash", "tab\there\nnewline", "emoji \U0001F600 and \u2028", "plain"]
    rows = [(i, None if i == 2 else f"user{i}", t, float(i * 10), None) for i, t in enumerate(texts)]
    _write_table(spark, folder, "posts", rows)
    out = os.path.join(folder, "out")
    got = posts.write_posts_json(spark, folder, out)
    lines = [line for f in sorted(os.listdir(out)) if f.endswith(".json")
             for line in open(os.path.join(out, f), encoding="utf-8").read().split("\n") if line]
    parsed = [json.loads(line) for line in lines]
    assert sorted((p["user"] is None, p["text"], p["retweets"]) for p in parsed) == \
        sorted((r["user"] is None, r["text"], r["retweets"]) for r in got.collect())
    assert all(set(p) == {"user", "text", "retweets"} and isinstance(p["retweets"], int) for p in parsed)
    with pytest.raises(Exception):
        posts.write_posts_json(spark, folder, out)


def test_read_posts_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="quarry-posts-")
    rows = [(1, "a", "x", 51.0, None), (2, "b", "y", None, 7.9), (3, "c", "z", None, None), (4, None, "w", None, None)]
    _write_table(spark, folder, "posts", rows)
    bad = os.path.join(folder, "quarantine")
    good = posts.read_posts(spark, folder, quarantine_path=bad).collect()
    assert sorted((r["seq"], r["retweets_int"]) for r in good) == [(1, 51), (2, 7)]
    assert sorted(r["seq"] for r in spark.read.parquet(bad).collect()) == [3, 4]


def test_survey_job_reads_csv(spark, capsys):
    folder = tempfile.mkdtemp(prefix="quarry-survey-")
    path = os.path.join(folder, "survey.csv")
    with open(path, "w") as f:
        f.write("tucaseid,telfs,tesex,teage,t010101,t050101,t120101\n"
                "1,1,1,30,600,120,60\n2,3,2,20,300,0,90\n2,3,2,20,300,0,90\n")
    assert survey.main([path]) == 0
    out = capsys.readouterr().out
    assert "working" in out and "not working" in out


def test_qa_job_prints_fixed_width(spark, capsys):
    folder = tempfile.mkdtemp(prefix="quarry-qa-")
    path = os.path.join(folder, "postings.csv")
    with open(path, "w") as f:
        f.write("1,1,,,9,Java\n2,2,,1,3\n2,3,,1,7\n1,4,,,5,PHP\n2,5,,4,8\n2,6,,99,8\n")
    assert qa.main([path]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if "%" in line]
    assert len(lines) == 2 and all(len(line) == len(lines[0]) for line in lines)
    assert any("Java" in line for line in lines) and any("PHP" in line for line in lines)


def test_format_report_columns(spark):
    report = spark.createDataFrame([("Java", 100.0, 3, 7)], "lang string, percent double, size int, median_score int")
    assert qa.format_report(report).first()["value"] == "      7  Java           100.0%          3"
