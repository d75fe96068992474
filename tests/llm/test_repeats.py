import hashlib
import random
from collections import Counter

from tablelearn.llm import repeats as R


def brute(rows):
    raw = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(b[i:i + R.LENGTH] for _, b in raw for i in range(len(b) - R.LENGTH + 1))
    out = []
    for d, b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - R.LENGTH + 1):
            if seen[b[i:i + R.LENGTH]] > 1:
                gone[i:i + R.LENGTH] = b"\1" * R.LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((d, len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    return sorted(out)


def found(rows):
    return sorted((r["doc_id"], r["found"]["n_bytes"], sum(s["end"] - s["start"] for s in r["found"]["removed"]),
                   len(r["found"]["removed"]), r["found"]["kept_sha256"]) for r in rows)


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgé ", k=n))
    shared = [text(n) for n in (150, 185, 199, 230, 600)]
    rows = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "xy" * 300, text(5000)]
    rows += [text(rng.randint(0, 400)) + rng.choice(shared)[rng.randint(0, 20):] + text(rng.randint(0, 30)) + rng.choice(shared) for _ in range(60)]
    rows += [rows[-1]] * 3 + [text(300) + shared[4][:250] + "Z" + shared[4][251:]]
    rows = list(enumerate(rows)) + [(7, "same row " * 50), (7, "same row " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS edges")
    assert found(R.find_repeats(docs).collect()) == brute(rows)


def test_trie_branches_where_suffixes_part():
    words = [b"abcd", b"abce", b"ab", b"abcd", b"x", b"abcdz"]
    nodes = {(d, tuple(sorted(m))) for d, m in R.blind_trie(words)}
    assert nodes == {(0, (0, 1, 2, 3, 4, 5)), (2, (0, 1, 2, 3, 5)), (3, (0, 1, 3, 5)), (4, (0, 3, 5))}


def test_tables_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    out = R.document_repeats(spark, sf001)
    assert sorted(tuple(r) for r in out.collect()) == brute(rows)


def test_empty_table(spark):
    assert R.find_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
