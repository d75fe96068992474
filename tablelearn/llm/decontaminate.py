"""Find and remove benchmark passages in training text with a generalised suffix automaton.

The words of all benchmark items form one automaton. Each document is streamed through it while
the longest matching length is tracked; a word is *hit* when it lies inside an occurrence of
``window`` consecutive item words (or of a whole shorter item). Stretches whose word triples
never occur in any item cannot hold a match, so a vectorised hash lookup skips them and the
automaton only walks what remains, on the true words.

The benchmark is cut into blocks that end with the item that reaches ``BLOCK_WORDS`` words. One block's automaton at a
time is broadcast and held against all documents, which are written with what was found before the next
block follows. So a task needs as much memory for many blocks as for one.

Nulls and empty texts have no words and are never hit. Items without words or without an id never
count as found, though words of an item without an id are hit. Items with the same id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm import texts
from tablelearn.session import run_folder, write_table

WINDOW = 10
BLOCK_WORDS = 200_000
FOUND = "n_words long, hits array<int>, cuts array<struct<start:int,end:int>>, items array<string>"


class Automaton:
    """Suffix automaton over the word sequences of several items, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.marks: dict[int, dict[int, set[str]]] = {}
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            size = min(window, len(words))
            for i, state, matched in self.walk(words, size):
                if matched == size:
                    self.marks.setdefault(state, {}).setdefault(size, set()).update([] if item is None else [item])

    def _clone(self, state: int, word: bytes, target: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._clone(state, word, target)
        return new

    def walk(self, words: list[bytes], cap: int) -> Iterator[tuple[int, int, int]]:
        """Per word: its position, the state of the longest match that ends there (``cap`` words at most), its length."""
        state, matched = 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched > cap:
                matched = cap
            while state and self.length[self.link[state]] >= matched:
                state = self.link[state]
            yield i, state, matched

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every item window that occurs in ``words``."""
        for i, state, matched in self.walk(words, self.window):
            while state > 0:
                for size, items in self.marks.get(state, {}).items():
                    if size <= matched:
                        yield i + 1 - size, i + 1, items
                state = self.link[state]
                matched = self.length[state]


def _words(text: str) -> list[bytes]:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = texts.word_spans(data, np.array([0, len(data)]), texts.ALNUM)
    raw = texts.LOWER[data].tobytes()
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return texts.range_hashes(texts.prefix_hashes(data), starts, ends)


def _candidates(known: np.ndarray, gram: int, least: int, hashes: np.ndarray, rows: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges, each in one text, of ``least`` words or more whose ``gram``-word runs all occur in items."""
    grams = texts.gram_hashes(hashes, gram)
    if not len(grams) or not len(known):
        return []
    at = np.searchsorted(known, grams)
    at[at == len(known)] = 0
    good = np.zeros(len(grams) + 2, np.int8)
    good[1:-1] = (known[at] == grams) & (rows[:len(grams)] == rows[gram - 1:])
    # Runs may not cross from one text to the next; the last gram of a text never reaches over its end.
    edges = np.diff(good)
    firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1 + gram
    return [(a, b) for a, b in zip(firsts.tolist(), lasts.tolist()) if b - a >= least]


def _scanner(block, window: int) -> Column:
    """Function column that holds a text against one broadcast block of items."""

    @F.arrow_udf(returnType=FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, known, gram, least = block.value
        for column in batches:
            found = []
            for _, data, offsets in texts.slices(column):
                starts, ends, rows = texts.word_spans(data, offsets, texts.ALNUM)
                first = np.searchsorted(rows, np.arange(len(offsets)))
                part = [{"n_words": n, "hits": [], "cuts": [], "items": set()} for n in np.diff(first).tolist()]
                for a, b in _candidates(known, gram, least, _word_hashes(data, starts, ends), rows):
                    words = [texts.LOWER[data[s:e]].tobytes() for s, e in zip(starts[a:b], ends[a:b])]
                    # A run can join the end of one text and the start of the next only when gram is 1.
                    for lo, hi in _by_row(rows, a, b):
                        hit = np.zeros(hi - lo, bool)
                        row = int(rows[lo])
                        for s, e, items in automaton.occurrences(words[lo - a:hi - a]):
                            hit[s:e] = True
                            part[row]["items"] |= items
                        at = np.flatnonzero(hit)
                        part[row]["hits"] += (at + lo - first[row]).tolist()
                        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []:
                            part[row]["cuts"].append({"start": int(starts[lo + run[0]] - offsets[row]),
                                                      "end": int(ends[lo + run[-1]] - offsets[row])})
                found += part
            yield pa.array([x | {"items": sorted(x["items"])} for x in found], _FOUND_TYPE)

    return scan


def _by_row(rows: np.ndarray, a: int, b: int) -> list[tuple[int, int]]:
    inner = (np.flatnonzero(np.diff(rows[a:b])) + a + 1).tolist()
    return list(zip([a, *inner], [*inner, b]))


_FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
    ("cuts", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string())),
])


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[tuple]:
    """Automaton, sorted hashes of its word runs, their length and the shortest window, for each block of items."""
    def built(block):
        least = min(min(window, len(w)) for _, w in block)
        gram, known = min(3, least), []
        for _, words in block:
            joined = np.frombuffer(b" ".join(words), np.uint8)
            starts, ends, _ = texts.word_spans(joined, np.array([0, len(joined)]), texts.ALNUM)
            known.append(texts.gram_hashes(_word_hashes(joined, starts, ends), gram))
        return Automaton(block, window), np.unique(np.concatenate(known)), gram, least

    block, size = [], 0
    for row in items.toLocalIterator():
        words = _words(row["text"] or "")
        if words:
            block.append((row["item_id"], words))
            size += len(words)
        if size >= block_words:
            yield built(block)
            block, size = [], 0
    if block:
        yield built(block)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column ``found`` to ``docs``: word count, positions of hit words, byte ranges to cut, item ids.

    ``items`` has the columns item_id and text. Other columns of ``docs`` stay as they are; one named ``found`` is replaced.
    """
    spark, folder = docs.sparkSession, None
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")

    def scanned(rows: DataFrame, block) -> DataFrame:
        """Add what one block finds to what earlier ones found."""
        rows = rows.withColumn("_new", _scanner(block, window)(F.col("text")))
        parts = [F.col(c) for c in ("_new", "_passages") if c in rows.columns]
        merged = [F.array_sort(F.array_distinct(F.concat(*[p[field] for p in parts]))).alias(field) for field in ("hits", "cuts", "items")]
        return rows.withColumn("_passages", F.struct(F.col("_new.n_words").alias("n_words"), *merged)).drop("_new")

    rows, shared = docs, None
    for n, block in enumerate(_blocks(items, window, block_words)):
        if shared:
            folder = folder or run_folder(spark, "passages")
            rows = write_table(rows, f"{folder}/{n}")
            shared.destroy()
        shared = spark.sparkContext.broadcast(block)
        rows = scanned(rows, shared)
    if not shared:  # still counts the words
        rows = scanned(rows, spark.sparkContext.broadcast((None, np.zeros(0, np.uint64), 1, 1)))
    return rows.withColumn("found", F.col("_passages")).drop("_passages")


@F.arrow_udf(returnType=T.StringType())
def _without(text: pa.Array, cuts: pa.Array) -> pa.Array:
    kept = []
    for value, spans in zip(text.to_pylist(), cuts.to_pylist()):
        raw, at, out = (value or "").encode(), 0, []
        for span in spans or ():
            out.append(raw[at:max(at, span["start"])])
            at = max(at, span["end"])
        kept.append(b"".join([*out, raw[at:]]).decode())
    return pa.array(kept, pa.string())


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts; drop texts of which they cover more than ``max_coverage``.

    Other documents come back unchanged, with the columns of ``docs``.
    """
    found = find_passages(docs.select(F.struct("*").alias("doc"), "text"), items, window)
    hit = F.size("found.hits")
    kept = found.where(hit <= F.col("found.n_words") * F.lit(max_coverage))
    text = F.when(hit > 0, _without(F.col("text"), F.col("found.cuts"))).otherwise(F.col("text"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and the items found, with a digest of their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_passages(docs, items)
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"), F.col("found.items").alias("item_ids"))
