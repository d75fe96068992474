import hashlib
import re

import pytest

from tablelearn.llm import decontaminate as D

ITEMS = [("7", "One two three four five six seven eight nine ten eleven twelve."), ("8", "short item"), ("9", None),
         ("10", "..."), ("11", "one two three four five six seven eight nine ten"), (None, "alpha beta gamma"),
         ("12", "a b a b a b a b a b a b"), ("7", "one two three four five six seven eight nine ten eleven twelve")]
DOCS = [(0, None), (1, ""), (2, "x one TWO three, four five six seven eight nine ten eleven z"), (3, "a short-item here"),
        (4, "alpha beta gamma"), (5, "b a b a b a b a b a b"), (6, "short"), (7, "item é short item"), (8, "short"), (9, "item"),
        (10, "one two three four five six seven eight nine " * 3), (11, "é" * 50_000 + " short item " + "word " * 50_000),
        (2, "short item")]


def brute(text, window=10):
    words = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    hit, ids = set(), set()
    for item, body in ITEMS:
        own = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", body or "")]
        n = min(window, len(own))
        grams = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                ids |= {item} - {None}
    return len(words), sorted(hit), sorted(ids)


@pytest.mark.parametrize("block_words", [10, 200_000])
def test_words_in_item_windows_match_brute_force(spark, block_words):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumnRenamed("doc_id", "item_id")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = D.find_passages(docs, items, block_words=block_words).collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        found = row["found"]
        assert (found["n_words"], found["hits"], found["items"]) == brute(row["text"])


def test_one_block_at_a_time_is_shared(spark, monkeypatch):
    seen, share = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda context, value: seen.append(share(context, value)) or seen[-1])
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    plan = D.find_passages(docs, spark.createDataFrame(ITEMS, "item_id string, text string"), block_words=10)
    assert len(seen) >= 3 and plan._jdf.queryExecution().optimizedPlan().toString().count("scan(") == 1


def test_benchmark_without_items_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r["found"]) for r in D.find_passages(docs, items).collect()] == [(2, [], [], [])]


def test_passages_are_cut_and_clean_texts_stay(spark):
    docs = spark.createDataFrame([(1, "é keep this text. Short item! And this."), (2, "short item"), (3, None), (4, "clean")],
                                 "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert {tuple(r) for r in D.remove_passages(docs, items).collect()} == {
        (1, "é keep this text. ! And this."), (3, None), (4, "clean")}


def test_overlap_of_the_tables(spark, sf001):
    rows = D.benchmark_overlap(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert any(r["contaminated"] for r in rows)
    for r in rows:
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(r["item_ids"])).encode()).hexdigest()
