import random
import re

import pytest

from tablelearn.llm import near_dedup as X


def brute(rows):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = [d for d, _ in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return sorted((d, len(s), c) for (d, _), s, c in zip(rows, sets, low))


def made_up_rows():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    rows, boiler = [], " ".join(word() for _ in range(12))
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 20, 90, 300]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) + rng.choice(["", "", " " + boiler]))
    rows += [None, "", " \n", "one", "One", "one two", "one two three four five", "a b c d e " * 50, "a b c d e " * 60, word() * 9000] + [boiler] * 3
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("block", [7, X.BLOCK])
def test_components_match_brute_force(spark, block):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS n")
    assert sorted(tuple(r) for r in X.link_documents(docs, block).collect()) == brute(rows)


def test_tables_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in X.document_components(spark, sf001).collect()) == brute(rows)


def test_one_document_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, "x"), (2, text + " end", "y"), (9, "other", None), (None, None, None)]
    kept = X.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, root string"))
    assert kept.columns == ["doc_id", "text", "root"] and {r["doc_id"] for r in kept.collect()} == {2, 9, None}


def test_empty_table(spark):
    assert X.link_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
