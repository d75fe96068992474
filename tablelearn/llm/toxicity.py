"""Score texts for toxicity with a weighted lexicon that is learned from labelled rows.

Texts are folded first: lower case, accents dropped, look-alike letters of other scripts and digits
that stand for letters replaced, everything else a blank. One Aho-Corasick automaton then finds all
lexicon words and exception phrases. A word counts with its weight unless it stands in an exception
phrase; the sum is divided by the logarithm of the text's length, and a logistic curve turns
it into a score from 0 to 1.

Words are weighted by how much likelier they are in toxic texts. A phrase of a lexicon word
and its left neighbour is an exception when it occurs mainly in texts that aren't toxic. Both are
learned from at most ``SAMPLE`` labelled rows, which bounds the lexicon. Nulls count as empty; empty texts get the score of
texts without any lexicon word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm.sampling import bounded_sample

SAMPLE = 20_000
#: A word enters the lexicon if it occurs in so many toxic texts and is so many times likelier there.
MIN_TEXTS, MIN_LIFT = 5, 8.0

#: Letters of other scripts, digits and signs that are read as Latin letters. i, l and 1 are one letter.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "l": "i", "ı": "i",
}


class _Folding(dict):
    """Character table for ``str.translate`` that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        parts = unicodedata.normalize("NFKD", chr(code).lower())
        kept = "".join(LOOKALIKES.get(c, c) for c in parts if not unicodedata.combining(c))
        self[code] = kept if kept.isalpha() else " " if unicodedata.category(chr(code))[0] not in "MC" or chr(code).isspace() else ""
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Folded text with one blank around and between all words."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Weights of folded words, exception phrases, and slope and offset of the score's logistic curve."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    offset: float = -1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", weight)
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", -self.weights[phrase.split(" ")[-1]])
        found.make_automaton()
        return found


def _strength(text: str | None, automaton) -> float:
    folded = fold(text)
    total = sum(weight for _, weight in automaton.iter(folded)) if len(automaton) else 0.0
    return max(0.0, total) / np.log2(2 + folded.count(" "))


def _strengths(lexicon: Lexicon) -> Column:
    @F.arrow_udf(returnType="double")
    def strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for column in batches:
            yield pa.array([_strength(text.as_py(), automaton) for text in column], pa.float64())

    return strength(F.col("text"))


@F.arrow_udf(returnType=T.ArrayType(T.StringType()))
def _folded_words(column: pa.Array) -> pa.Array:
    return pa.array([sorted({*fold(text.as_py()).split()}) for text in column], pa.list_(pa.string()))


def _phrases(words: set[str]) -> Column:
    @F.arrow_udf(returnType="array<string>")
    def phrases(column: pa.Array) -> pa.Array:
        out = []
        for text in column:
            own = fold(text.as_py()).split()
            out.append(sorted({f"{a} {b}" for a, b in zip(own, own[1:]) if b in words}))
        return pa.array(out, pa.list_(pa.string()))

    return phrases(F.col("text"))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression on one feature, by Newton steps."""
    rows, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        gradient = rows.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def learn_lexicon(labelled: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from rows (doc_id, text, toxic 0/1), of which at most ``sample`` ids are used; null labels are left out."""
    rows = bounded_sample(labelled.where(F.col("toxic").isNotNull()), "doc_id", sample).select("text", "toxic")
    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)

    def counted(terms: Column) -> DataFrame:
        return rows.select(F.explode(terms).alias("term"), "toxic").groupBy("term").agg(
            F.sum(F.col("toxic").cast("long")).alias("hot"), F.sum(1 - F.col("toxic").cast("long")).alias("cold"))

    lift = ((F.col("hot") + 0.5) / (toxic + 1)) / ((F.col("cold") + 0.5) / (clean + 1))
    words = (counted(_folded_words(F.col("text"))).where((F.col("hot") >= MIN_TEXTS) & (lift >= MIN_LIFT))
             .select("term", F.log(lift).alias("weight")).orderBy("term"))
    weights = {r["term"]: r["weight"] for r in words.collect()}
    exceptions = []
    if weights:
        mild = counted(_phrases(set(weights))).where((F.col("cold") >= MIN_TEXTS) & (lift < 1)).orderBy("term")
        exceptions = [r["term"] for r in mild.collect()]
    lexicon = Lexicon(weights, exceptions)
    seen = rows.select(_strengths(lexicon).alias("x"), F.col("toxic").cast("double").alias("y")).toPandas()
    if toxic and clean:
        lexicon.slope, lexicon.offset = _logistic(seen["x"].to_numpy(), seen["y"].to_numpy())
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) to ``docs``, from its ``text`` alone."""
    score = 1 / (1 + F.exp(-(F.lit(lexicon.slope) * _strengths(lexicon) + F.lit(lexicon.offset))))
    return docs.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids that no lexicon learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    chosen = bounded_sample(labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()), "doc_id", SAMPLE)
    lexicon = learn_lexicon(docs.join(F.broadcast(chosen), "doc_id"))
    scored = score_texts(docs, lexicon)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
