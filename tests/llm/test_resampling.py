import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from tablelearn.llm import resampling as R


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _ranked(docs, target, share=25):
    """Plain version: (doc_id, n_features, weight, score, rank) of all documents."""
    source, wanted = (Counter(f for text in texts for f in _features(text)[1]) for texts in ([t for _, t in docs], target))
    s, t = source.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in source}
    rows, fit = [], []
    for doc_id, text in docs:
        n_words, features = _features(text)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
        fit += [rows[-1]] if n_words >= 20 else []
    for rank, row in enumerate(sorted(fit, key=lambda r: (-r[3], -1 if r[0] is None else r[0]))[:share * len(fit) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def test_odd_rows_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(R, "_AT_ONCE", 50)  # so that texts are handled in several parts
    docs = [(i, " ".join(f"Wört{(i * j) % 17}-{j % 5}" for j in range(i % 60))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "\0 one\0two " * 30), (403, "long words " * 20_000), (404, "İK ß " * 30), (None, "no id " * 20)]
    target = ["Wört1 5 wört2 4", None, "one two"]
    frame = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, score int")
    out = R.rank_by_importance(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(((r["doc"]["doc_id"], *r[1:]) for r in out), key=repr) == _ranked(docs, target)


def test_repeated_rows_have_ranks_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)] * 8, "doc_id long, text string")
    out = R.rank_by_importance(docs, docs.limit(0)).collect()
    assert len(out) == 8 and sorted(r["rank"] for r in out if r["rank"]) == [1, 2]
    assert R.rank_by_importance(docs.limit(0), docs).collect() == []


def test_documents_match_a_plain_version(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, R.ranked_documents(spark, sf001).collect()), key=repr) == _ranked(docs, target)
