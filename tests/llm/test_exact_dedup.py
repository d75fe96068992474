from tablelearn.llm import exact_dedup as X
from tests.conftest import duck, same_rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, recipe string")


def test_copies_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = X.document_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
        expected = duck(folder).sql(X.DOCUMENT_COPIES_SQL).fetchall()
        if folder == sf001:
            assert same_rows(rows, expected)
        assert len(rows) == len(expected)


def test_odd_rows(spark):
    long = "some long text with many words and more of them " * 3000
    rows = [(5, "a  b", "x"), (3, "a\tb", "y"), (9, "a b", "z"), (2, None, None), (1, "", None), (7, long, ""), (8, long + " ", ""),
            (8, long, ""), (None, "a b", ""), (None, "alone", ""), (4, "a b", ""), (9, "a b", "again")]
    out = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in X.find_copies(frame(spark, rows)).collect()}
    assert out == {(5, 3, 5, False), (3, 3, 5, True), (9, 3, 5, False), (2, 1, 2, False), (1, 1, 2, True), (7, 7, 3, True),
                   (8, 7, 3, False), (None, 3, 5, False), (None, None, 1, True), (4, 4, 1, True)}
    kept = X.drop_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "recipe"]
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect()) == [
        (0, 5), (1, 0), (3, 3), (4, 3), (7, len(long))]


def test_empty_table(spark):
    assert X.find_copies(frame(spark, [])).collect() == []
