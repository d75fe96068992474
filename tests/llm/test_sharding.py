import zlib

from tablelearn.llm import sharding as X
from tests.conftest import duck, same_rows


def test_shards_match_sql(spark, sf001):
    rows = X.document_shards(spark, sf001)
    assert same_rows(rows.select("doc_id", "size", "shard", "slot").collect(), duck(sf001).sql(X.DOCUMENT_SHARDS_SQL).fetchall())


def test_odd_rows(spark):
    rows = [(i, "é" * (i % 9), 3) for i in range(300)] + [(None, None, 1), (7, None, 2), (7, "same", 2), (7, "same", 2), (500, "x" * 900, 0)]
    out = X.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 4).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in out) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    total, sizes = sum(r["size"] for r in out), {}
    for r in out:
        sizes.setdefault(r["shard"], []).append(r)
    for shard, members in sizes.items():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - total / 4) <= 901
    ordered = [r["doc_id"] or -1 for r in sorted(out, key=lambda r: (r["shard"], r["slot"]))]
    assert ordered == sorted(ordered)


def test_empty_table(spark):
    assert X.assign_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
