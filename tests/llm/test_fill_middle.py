import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelearn.llm import fill_middle as M


@given(st.text(alphabet="a\né€😀", max_size=60), st.integers(1, 9))
def test_line_ends_match_a_plain_split(text, block):
    index = M.LineIndex(np.frombuffer(text.encode(), np.uint8), block)
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    for k in range(len(lines) + 1):
        before = "".join(lines[:k])
        assert index.line_end(k) == (len(before.encode()), len(before))


def _rearranged(doc_id, text, rate=100):
    """Plain version of the whole operator for one document."""
    text, digest = text or "", hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    pre, mid, suf = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return len(lines), "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def test_odd_rows_match_a_plain_version(spark):
    rows = [(i, "".join(f"lïne {j}\n" for j in range(i % 40)) + "<" * (i % 3), "form") for i in range(200)]
    rows += [(300, None, "a"), (301, "", "b"), (302, "has <M> in it", "c"), (None, "no id\nat all", "d"), (5, "again", "e"), (5, "again", "e"),
             (303, "words €\n" * 100_000, "f"), (304, "\n\n", "g"), (305, ">\nP>", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for rate in (100, 40):
        out = M.rearrange(docs, rate).withColumn("again", M.restored(F.col("output"), F.col("form"))).collect()
        key = lambda row: tuple(map(repr, row))
        assert sorted(((r["doc"]["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in out), key=key) == sorted(
            ((i, *_rearranged(i, text, rate)) for i, text, _ in rows), key=key)
        assert all(r["again"] == (r["doc"]["text"] or "") for r in out)
    assert M.rearrange(docs.limit(0)).collect() == []


def test_documents_match_a_plain_version(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in M.rearranged_documents(spark, sf001).collect():
        n, form, before, middle, output = _rearranged(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r)[1:] == (n, form, before, middle, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, docs[r["doc_id"]] or "")))
