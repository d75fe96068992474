from itertools import islice, product

from pyspark.sql import functions as F

from tablelearn.llm import toxicity as X


def test_folding_reads_lookalikes_digits_and_accents():
    assert X.fold("ІD1ОТ, idiót! 1d10t​") == " idiot idiot idiot "
    assert X.fold(None) == X.fold("") == "  "


def test_exception_phrases_take_a_words_weight_away(spark):
    lexicon = X.Lexicon({"trash": 4.0}, ["the trash"], 2.0, -1.0)
    rows = [(1, "you are trash"), (2, "take out the trash"), (3, None), (4, ""), (5, "you tr4sh " + "word " * 5000), (5, "trashcan")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("other"))
    out = {(r["doc_id"], r["text"]): r["predicted"] for r in X.score_texts(docs, lexicon).collect()}
    assert [out[r] for r in rows] == [1, 0, 0, 0, 0, 0]


def test_words_and_exceptions_are_learned(spark):
    # Made-up sentences for the test.
    rows = [(i, f"w{i % 7} you clown w{i % 5}", 1) for i in range(60)] + [(100 + i, f"w{i % 7} circus clown w{i % 5}", 0) for i in range(8)]
    rows += [(200 + i, f"w{i % 7} w{i % 5} fine", 0) for i in range(200)] + [(None, "clown", 0), (900, None, 0), (901, "clown", None)]
    lexicon = X.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "ciown" in lexicon.weights and "circus ciown" in lexicon.exceptions
    assert X.learn_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int")).weights == {}


def test_a_lexicon_has_any_size(spark):
    # Made-up words for the test.
    words = " ".join("".join(w) for w in islice(product("abcdefgh", repeat=5), 6000))
    rows = [(i, words, 1) for i in range(5)] + [(10 + i, "plain text", 0) for i in range(30)]
    assert len(X.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).weights) == 6000


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = X.document_toxicity(spark, sf01).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows)
    assert right / len(rows) > 0.97 and any(r["toxic"] for r in rows)
