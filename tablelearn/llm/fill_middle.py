"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two line ends drawn from its doc_id. Its lines and code points are counted in blocks of fixed
size, and a Fenwick tree holds the sums. Descending that tree finds the block in which a cut lies, and only
this block is searched for the exact place, however long the text is.

The three parts are written as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each
behind its mark. A text stays as it is (``plain``) if it is empty, contains a mark, or isn't drawn. Null texts count as
empty, and a null doc_id draws like an empty one. Rows with the same doc_id and text are treated alike. An empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.texts import raw_bytes, release_memory

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of texts that are rearranged, and of these that begin with the suffix.
RATE, SUFFIX_FIRST = 100, 50
SEED = 7
BLOCK = 4096
_NEWLINE = 10
_MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]


def _begins(data: np.ndarray) -> np.ndarray:
    """True at the first byte of each code point."""
    return (data & 0xC0) != 0x80


class LineIndex:
    """Fenwick tree over the blocks of one text's UTF-8 bytes, with the number of line ends and code points."""

    def __init__(self, data: np.ndarray, block: int = BLOCK):
        self.data, self.block = data, block
        starts = np.arange(0, len(data), block)
        lines, points = ((np.add.reduceat(hit, starts, dtype=np.int64).tolist() if len(data) else []) for hit in (data == _NEWLINE, _begins(data)))
        self.lines, self.points, self.size = [0, *lines], [0, *points], len(starts)
        for i in range(1, self.size + 1):
            above = i + (i & -i)
            if above <= self.size:
                self.lines[above] += self.lines[i]
                self.points[above] += self.points[i]

    def line_end(self, k: int) -> tuple[int, int]:
        """Bytes and code points before the end of line ``k`` (counted from 1), or in the whole text if it has fewer line ends."""
        at = points = 0
        step = 1 << self.size.bit_length() if k else 0
        while step:
            if at + step <= self.size and self.lines[at + step] < k:
                at += step
                k -= self.lines[at]
                points += self.points[at]
            step >>= 1
        if not k or at == self.size:
            return min(at * self.block, len(self.data)), points
        begin = at * self.block
        rest = self.data[begin:begin + self.block]
        size = int(np.flatnonzero(rest == _NEWLINE)[k - 1]) + 1
        return begin + size, points + int(np.count_nonzero(_begins(rest[:size])))


def _cut(data: np.ndarray, draws: list[int], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of lines, form, code points of prefix and middle, and the text as rearranged."""
    text = data.tobytes()
    n = text.count(b"\n") + (len(text) > 0 and text[-1] != _NEWLINE)
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in _MARKS):
        return n, "plain", None, None, text
    index = LineIndex(data)
    (a, before), (b, until) = (index.line_end(k) for k in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, suffix = _MARKS[0] + text[:a], _MARKS[1] + text[b:]
    first = draws[3] % 100 < suffix_first
    parts = (suffix, prefix) if first else (prefix, suffix)
    return n, "spm" if first else "psm", before, until - before, b"".join((*parts, _MARKS[2], text[a:b]))


_FIELDS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())]


def rearrange(docs: DataFrame, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, ...): ``doc`` (the row itself), n (lines), form, prefix_chars, middle_chars and output."""
    @F.arrow_udf(returnType="struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:binary>")
    def cut(column: pa.Array, digests: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(column)
        rows = [_cut(data[a:b], [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)], rate, suffix_first)
                for a, b, digest in zip(offsets[:-1], offsets[1:], digests.to_pylist())]
        out = pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(_FIELDS)], fields=[pa.field(*f) for f in _FIELDS])
        release_memory()
        return out

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    made = docs.select(F.struct("*").alias("doc"), cut("text", digest).alias("made"))
    return made.select("doc", *[F.col("made.output").cast("string").alias("output") if name == "output" else f"made.{name}" for name, _ in _FIELDS])


def restored(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix, suffix = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2))), F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document, rearranged and restored."""
    made = rearrange(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return made.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
