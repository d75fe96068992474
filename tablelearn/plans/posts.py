"""Message-corpus jobs: whole-file corpus, class counts, vocabularies, tokens, TF-IDF, a naive
Bayes message classifier and word vectors.

The class of a message is its parent directory and its split ('train' or 'test') the directory
above. Inverse document frequencies, the class index and the classifier are fitted on the
training messages only and reused unchanged on the test messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import path_part
from tablelearn.functions.text import STOP_WORDS, space_split, word_split, word_tokens
from tablelearn.operators.joins import join_frequent_apart
from tablelearn.operators.metrics import classification_summary
from tablelearn.operators.neighbours import nearest_documents
from tablelearn.operators.numbering import row_index
from tablelearn.operators.text import (
    DEFAULT_WIDTH,
    NaiveBayesTextModel,
    document_frequencies,
    hashed_position,
    nearest_by_cosine,
    sparse_vectors,
    term_counts,
    tfidf,
    word_vectors,
)
from tablelearn.session import run_folder, write_table
from tablelearn.sources.tables import read_table

_POSTS_SQL = """(SELECT path,
        CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[-3] END AS split,
        CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS label,
        text FROM news_posts)"""


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, split, label, text)`` per message file; text kept byte for byte."""
    posts = read_table(spark, data_dir, "news_posts")
    return posts.select("path", path_part(F.col("path"), 3).alias("split"),
                        path_part(F.col("path"), 2).alias("label"), "text")


INGEST_POSTS_SQL = f"SELECT * FROM {_POSTS_SQL}"


def ingest_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus table with class and split from each path; written out."""
    out = out_dir or run_folder(spark, "ingest_posts")
    return write_table(corpus(spark, data_dir), f"{out}/corpus")


POSTS_PER_LABEL_SQL = f"SELECT split, label, count(*) AS n_docs FROM {_POSTS_SQL} GROUP BY split, label"


def posts_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message files per (split, class); nulls form their own groups."""
    return corpus(spark, data_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_docs"))


_WORDS_SQL = """list_filter(list_transform(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda t: lower(t)),
                            lambda t: t <> '')"""

VOCABULARY_SIZES_SQL = f"""
WITH t AS (SELECT text FROM {_POSTS_SQL} WHERE split = 'train')
SELECT (SELECT count(DISTINCT s) FROM (SELECT unnest(string_split(lower(text), ' ')) AS s FROM t)) AS n_space_tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest({_WORDS_SQL}) AS w FROM t)) AS n_word_tokens
"""


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased training tokens under a single-space split and under a non-word split."""
    train = corpus(spark, data_dir).filter(F.col("split") == "train").select("text")
    pieces = train.select(F.explode(F.array(
        F.struct(F.lit("space").alias("kind"), space_split(F.col("text")).alias("toks")),
        F.struct(F.lit("word").alias("kind"), word_split(F.col("text")).alias("toks")))).alias("p"))
    tokens = pieces.select(F.col("p.kind").alias("kind"), F.explode("p.toks").alias("token")).distinct()
    per_kind = tokens.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    return per_kind.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "space", F.col("n"))), F.lit(0)).cast("long").alias("n_space_tokens"),
        F.coalesce(F.sum(F.when(F.col("kind") == "word", F.col("n"))), F.lit(0)).cast("long").alias("n_word_tokens"))


_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)

TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n, token IN ({_STOP_LIST}) AS is_stopword
FROM (SELECT unnest({_WORDS_SQL}) AS token FROM {_POSTS_SQL} WHERE split = 'train') GROUP BY token
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word token over the training texts, flagging the stop words."""
    train = corpus(spark, data_dir).filter(F.col("split") == "train")
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return (train.select(F.explode(word_split(F.col("text"))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("is_stopword", F.array_contains(stops, F.col("token"))))


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, split, label, tokens)`` for every message."""
    return corpus(spark, data_dir).select("path", "split", "label", word_tokens(F.col("text")).alias("tokens"))


_TOKENS_SQL = f"list_filter({_WORDS_SQL}, lambda t: length(t) >= 2 AND t NOT IN ({_STOP_LIST}))"

TOKENIZE_POSTS_SQL = f"SELECT path, {_TOKENS_SQL} AS tokens FROM {_POSTS_SQL}"


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lower-cased word tokens of every message, without stop words or one-letter tokens."""
    return tokenized(spark, data_dir).select("path", "tokens")


_TF_SQL = f"""(SELECT path, term, count(*) AS tf FROM
               (SELECT path, unnest({_TOKENS_SQL}) AS term FROM {_POSTS_SQL}) GROUP BY path, term)"""

POST_TERM_COUNTS_SQL = f"SELECT * FROM {_TF_SQL}"


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token in each message."""
    return term_counts(tokenized(spark, data_dir))


def hashed_term_vectors(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per message: width, token count, distinct terms and non-zero hashed positions."""
    toks = tokenized(spark, data_dir)
    positions = F.transform(F.col("tokens"), lambda t: hashed_position(t, width))
    return toks.select(
        "path", F.lit(width).cast("int").alias("width"), F.size("tokens").cast("long").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).cast("long").alias("n_distinct_terms"),
        F.size(F.array_distinct(positions)).cast("long").alias("n_nonzero"))


_M_SQL = f"(SELECT count(*) FROM {_POSTS_SQL} WHERE split = 'train')"
_IDF_SQL = f"""(SELECT term, count(*) AS doc_freq, ln(({_M_SQL} + 1.0) / (count(*) + 1.0)) AS idf
                FROM {_TF_SQL} t JOIN {_POSTS_SQL} p USING (path) WHERE p.split = 'train' GROUP BY term)"""

IDF_TERMS_SQL = f"SELECT * FROM {_IDF_SQL}"


def _train_idf(toks: DataFrame):
    train = toks.filter(F.col("split") == "train")
    m = train.count()
    return document_frequencies(term_counts(train), m), m


def idf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of every training term."""
    idf, _ = _train_idf(tokenized(spark, data_dir))
    return idf


POST_TFIDF_SQL = f"""
SELECT t.path, t.term, t.tf, t.tf * coalesce(i.idf, ln({_M_SQL} + 1.0)) AS tfidf
FROM {_TF_SQL} t LEFT JOIN {_IDF_SQL} i USING (term)
"""


def post_tfidf(spark: SparkSession, data_dir: str, path_contains: str | None = None) -> DataFrame:
    """TF-IDF of every term of every message, IDF fitted on the training messages only.

    ``path_contains`` keeps only messages whose path contains that text (case-sensitive).
    """
    toks = tokenized(spark, data_dir)
    idf, m = _train_idf(toks)
    docs = toks if path_contains is None else toks.filter(F.col("path").contains(path_contains))
    return tfidf(term_counts(docs), idf, m).select("path", "term", "tf", "tfidf")


def labeled_post_vectors(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH, out_dir: str | None = None) -> DataFrame:
    """Every message as a sparse vector of its hashed TF-IDF weights, with its class number; written out.

    Class numbers and inverse document frequencies are fitted on the training messages only; a class that these
    don't have is null.
    """
    out = out_dir or run_folder(spark, "labeled_post_vectors")
    toks = write_table(tokenized(spark, data_dir), f"{out}/tokens")
    index = write_table(fit_label_index(toks.filter(F.col("split") == "train")), f"{out}/label_index")
    idf, m = _train_idf(toks)
    idf = write_table(idf, f"{out}/idf")
    docs = toks.select("path", "split", "label").join(index, "label", "left").select("path", "split", F.col("idx").alias("label_idx"))
    return write_table(sparse_vectors(tfidf(term_counts(toks), idf, m), docs, width=width), f"{out}/vectors")


SIMILAR_POSTS_SQL = f"""
WITH w AS (SELECT t.path, p.split, t.term, t.tfidf FROM ({POST_TFIDF_SQL}) t JOIN {_POSTS_SQL} p USING (path)),
     n AS (SELECT path, sqrt(sum(tfidf * tfidf)) AS length FROM w GROUP BY path),
     s AS (SELECT a.path, b.path AS similar_path, sum(a.tfidf * b.tfidf) AS dot
           FROM w a JOIN w b USING (term) WHERE a.split = 'test' AND b.split = 'train' GROUP BY a.path, b.path),
     c AS (SELECT s.path, similar_path, round(dot / (x.length * y.length), 9) AS similarity
           FROM s JOIN n x ON x.path = s.path JOIN n y ON y.path = similar_path WHERE dot > 0)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY similarity DESC, similar_path) AS INTEGER) AS rank, similar_path, similarity
FROM c WHERE similarity > 0 QUALIFY rank <= 10
"""


def similar_posts(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` training messages closest in wording to each test message, by cosine of their TF-IDF vectors; written out.

    Words that only one of two messages has count in its length. A message without words has no neighbours.
    """
    out = out_dir or run_folder(spark, "similar_posts")
    toks = write_table(tokenized(spark, data_dir).filter(F.col("split").isin("train", "test")), f"{out}/tokens")
    idf, m = _train_idf(toks)
    idf = write_table(row_index(idf, [F.col("term")], "position"), f"{out}/idf")
    weight = F.col("tf") * F.coalesce("idf", F.log(F.lit(m + 1.0)))
    weights = join_frequent_apart(term_counts(toks), idf, "term", "doc_freq").select("path", "position", weight.alias("weight"))
    # Words that no training message has can't be shared with one.
    vectors = weights.groupBy(F.col("path").alias("id")).agg(
        F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "weight"))).alias("v"), F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("length"))
    vectors = vectors.join(toks.select(F.col("path").alias("id"), "split"), "id").select(
        "id", "split", F.col("v.position").alias("positions"), F.col("v.weight").alias("weights"), "length")
    vectors = write_table(vectors, f"{out}/vectors")
    found = nearest_documents(vectors.filter(F.col("split") == "test"), vectors.filter(F.col("split") == "train"), k)
    return write_table(found.select(F.col("id").alias("path"), "rank", F.col("near").alias("similar_path"), "similarity"), f"{out}/similar")


LABEL_INDEX_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT label FROM {_POSTS_SQL} WHERE split = 'train' AND label IS NOT NULL)
"""


def fit_label_index(train: DataFrame, label: str = "label") -> DataFrame:
    """Class numbers 0..k-1 for the distinct non-null training labels, in label order."""
    labels = train.select(label).filter(F.col(label).isNotNull()).distinct()
    return row_index(labels, [F.col(label)], name="idx").select(label, F.col("idx").cast("int").alias("idx"))


def label_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training class names mapped to class numbers; the same table numbers the test messages."""
    out = out_dir or run_folder(spark, "label_index")
    c = corpus(spark, data_dir)
    index = write_table(fit_label_index(c.filter(F.col("split") == "train")), f"{out}/label_index")
    test = c.filter(F.col("split") == "test").select("path", "label").join(index, "label", "left")
    write_table(test.select("path", "label", "idx"), f"{out}/test_labels")
    return index


def classify_messages(spark: SparkSession, data_dir: str, width: int | None = DEFAULT_WIDTH,
                      out_dir: str | None = None) -> DataFrame:
    """Naive Bayes over TF-IDF (hashed into ``width`` positions, or one per term when None).

    Returns ``(path, label, predicted)`` for every test message.
    """
    out = out_dir or run_folder(spark, "message_classifier")
    toks = write_table(tokenized(spark, data_dir), f"{out}/tokens")
    idf, m = _train_idf(toks)
    idf = write_table(idf, f"{out}/idf")
    feature = hashed_position(F.col("term"), width) if width else F.col("term")
    values = tfidf(term_counts(toks), idf, m).groupBy("path", feature.alias("feature")).agg(F.sum("tfidf").alias("value"))
    values = write_table(values, f"{out}/values")
    train_docs = toks.filter((F.col("split") == "train") & F.col("label").isNotNull()).select("path", "label")
    write_table(fit_label_index(train_docs), f"{out}/label_index")
    model = NaiveBayesTextModel.fit(values, train_docs, width if width else idf.count(), out)
    test_docs = toks.filter(F.col("split") == "test").select("path", "label")
    return model.predict(values.join(test_docs.select("path"), "path", "left_semi"), test_docs).select("path", "label", "predicted")


def text_classify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted class of every test message from hashed TF-IDF naive Bayes (2^18 positions)."""
    out = out_dir or run_folder(spark, "text_classify")
    return write_table(classify_messages(spark, data_dir, DEFAULT_WIDTH, out), f"{out}/predictions")


def text_classify_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the message classifier on the test messages."""
    scored = classify_messages(spark, data_dir, DEFAULT_WIDTH)
    s = classification_summary(scored, "label", "predicted")
    return s.select(F.col("n_total").alias("n_test"), "n_correct", "accuracy", "weighted_f1")


def word2vec_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """100-dimensional skip-gram vectors of the training vocabulary (tokens seen at least 5 times)."""
    out = out_dir or run_folder(spark, "word2vec")
    train = tokenized(spark, data_dir).filter(F.col("split") == "train")
    model = word_vectors(train)
    if model is None:
        return write_table(spark.createDataFrame([], "word string, vector array<float>"), f"{out}/word_vectors")
    from pyspark.ml.functions import vector_to_array

    vectors = model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))
    return write_table(vectors, f"{out}/word_vectors")


def word2vec_synonyms(spark: SparkSession, data_dir: str, word: str = "hockey", k: int = 20) -> DataFrame:
    """The ``k`` words whose learned vectors are closest in cosine to ``word``."""
    return nearest_by_cosine(word2vec_vectors(spark, data_dir), word, k)
