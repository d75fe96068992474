import os

import pytest

import corpus_pipeline
from tablelearn.llm import bpe, exact_dedup, near_dedup


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.toPandas(), kept.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]


def test_run_encodes_what_is_kept(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert rows and all(len(r["token_ids"]) == 4 * r["n_tokens"] and r["restored"] for r in rows)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: repeated ids with other texts, repeated rows, nulls, and columns named like those of the operators."""
    def text(topic):
        return " ".join(f"{topic}{i} and the {topic}" for i in range(40))

    rows = [(2, text("sea")), (7, text("sea") + " again"), (7, text("mountain")), (8, text("river")), (8, text("river")), (9, text("river").replace(" ", "  ")),
            (10, None), (11, None), (12, ""), (None, text("wood")), (None, text("wood")), (13, "x")]
    return spark.createDataFrame([(i, t, "en", "web", 0, "mine", b"1", 5) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, found string, token_ids binary, kept int")


def test_repeated_ids_and_rows_lose_no_text(spark, odd_docs):
    once = exact_dedup.drop_copies(odd_docs)
    left = near_dedup.drop_near_copies(once)
    assert once.columns == left.columns == odd_docs.columns
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:3]) for r in once.collect()) == [
        (0, "woo"), (2, "sea"), (7, "mou"), (7, "sea"), (8, "riv"), (10, ""), (13, "x")]
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:3]) for r in left.collect()) == [
        (0, "woo"), (2, "sea"), (7, "mou"), (8, "riv"), (10, ""), (13, "x")]


def test_stages_take_odd_and_empty_tables(spark, sf001, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, sf001).columns == docs.columns
        cut = corpus_pipeline.remove_benchmark_passages(spark, docs, sf001).collect()
        assert len(cut) == docs.count() and {r["found"] for r in cut} <= {"mine"}
        assert all(r["restored"] for r in corpus_pipeline.encode_documents(spark, docs, sf001).collect())


def test_a_column_of_token_ids_is_replaced(spark):
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    docs = spark.createDataFrame([(1, "some words " * 50, b"old"), (2, "short", b"old")], "doc_id long, text string, token_ids binary")
    assert all(len(r["token_ids"]) % 4 == 0 for r in bpe.encode_texts(docs, codec, 100, 40).collect())
