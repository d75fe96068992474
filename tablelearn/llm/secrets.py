"""Find secrets in texts by fixed formats and by a linear-chain conditional random field.

Fixed formats give the base spans: assignments to a name like ``password``, access keys, and long
hexadecimal runs. The random field then tags tokens as begin, inside or outside of a secret, from
each token's shape, the neighbouring words and features of the whole text, decoded by Viterbi. Its
spans are added where they touch no base span; base spans always stay.

Windows of tokens are opened wherever something suggests a secret: a value after ``:`` or ``=``, a word
after one like ``passphrase`` or ``login``, or a run of signs that isn't a plain word, since it holds digits or inner
punctuation. Each window holds that value and at most ``BEFORE`` tokens before it, and the field alone decides
on its tags. Plain words elsewhere are outside, so the chain falls apart into short windows, and decoding
those gives the same tags as decoding the whole text.

The field is fitted on windows of at most ``SAMPLE`` documents, tagged by the base spans, with the
names that the fixed formats know hidden half the time so that it learns from shapes and
surroundings as well. Spans are in code points, ends exclusive. Null and empty texts have none.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm.sampling import bounded_sample

SAMPLE = 20_000
BEFORE = 4
WIDTH = 1 << 14
#: Least mean log-odds of a span's tokens against all of them being outside.
MIN_MARGIN = 2.0
BASE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_VALUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{12,}")
_NAMED = re.compile(r"""[:=]\x20*["']?([^\s"']{4,})|\b(?:pass|pwd|pin\b|secret|credential|token|key|login)\w*\x20+(?:(?:is|was)\x20+)?([^\s"':=]\S{3,})""", re.I)
_ODD = re.compile(r"""(?<!\S)["'(\[]*+(?=\S{6})([^\W\d_]*+(?:[0-9_]|[^\w\s]\w)\S*)""")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_OUTSIDE, _BEGIN, _INSIDE = 0, 1, 2


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed formats, by start and then by kind as in ``BASE_KINDS``."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return [(s, e, BASE_KINDS[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _values(text: str) -> list[tuple[int, int]]:
    """Spans of what may be the value of a secret, by start; of those that overlap, the one of the narrower pattern."""
    out = [m.span() for m in _VALUE.finditer(text)]
    for pattern in (_NAMED, _ODD):
        known, k, more = sorted(out), 0, []
        for m in pattern.finditer(text):
            start = m.start(m.lastindex)
            end = start + len(m[m.lastindex].rstrip(".,;:)]'\""))
            while k < len(known) and known[k][1] <= start:
                k += 1
            if end > start and (k == len(known) or known[k][0] >= end):
                more.append((start, end))
        out += more
    return sorted(out)


def _windows(text: str) -> list[list[tuple[int, int]]]:
    """Token spans of the stretches in which a secret may lie."""
    out: list[list[tuple[int, int]]] = []
    for value in _values(text):
        before = [m.span() for m in _TOKEN.finditer(text, max(0, value[0] - 80), value[0])][-BEFORE:]
        if out and before and before[0][0] < out[-1][-1][1]:
            out[-1] += [t for t in before if t[0] >= out[-1][-1][1]] + [value]
        elif out and not before and value[0] <= out[-1][-1][1]:
            out[-1].append(value)
        else:
            out.append([*before, value])
    return out


def _shape(token: str) -> str:
    return re.sub(r"(.)\1+", r"\1", re.sub(r"[0-9]", "0", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", token))))[:8]


def _features(text: str, window: list[tuple[int, int]], whole: list[str], hide: bool = False) -> list[list[int]]:
    """Hashed features of each token of a window; ``hide`` drops the names of the fixed formats."""
    tokens = [text[a:b] for a, b in window]
    words = [t.lower()[:16] if len(t) < 12 else "#" for t in tokens]
    if hide:
        words = ["?" if any(n in w for n in _NAMES) else w for w in words]
    after = text[window[-1][1]:window[-1][1] + 1]
    out = []
    for i, token in enumerate(tokens):
        varied = len(set(token)) / len(token)
        stems = [f"y{words[i][:4]}", f"u{words[i - 1][:4] if i else '^'}", f"z{words[i - 2][:4] if i > 1 else '^'}"]
        own = [*stems, f"w{words[i]}", f"s{_shape(token)}", f"n{min(12, int(2 * math.log2(len(token) + 1)))}", f"v{int(varied * 5)}",
               f"p{words[i - 1] if i else '^'}", f"q{words[i + 1] if i + 1 < len(words) else '$' + after}",
               f"r{words[i - 2] if i > 1 else '^'}", f"x{_shape(token)}{words[i - 1] if i else '^'}", *whole]
        out.append([crc32(f.encode()) % WIDTH for f in own])
    return out


def _whole_text(text: str, windows: int) -> list[str]:
    return [f"d{min(5, windows)}", f"l{int(math.log2(len(text) + 1))}", f"c{min(5, text.count('=') * 200 // (len(text) + 1))}"]


@F.arrow_udf(returnType=T.ArrayType(T.StructType([T.StructField("features", T.ArrayType(T.ArrayType(T.IntegerType()))),
                                                  T.StructField("tags", T.ArrayType(T.IntegerType()))])))
def _examples(column: pa.Array) -> pa.Array:
    """Windows of each text with the tags that the base spans give."""
    out = []
    for value in column:
        text, rows = value.as_py() or "", []
        windows = _windows(text)
        base = base_spans(text) if windows else []
        for k, window in enumerate(windows):
            tags = []
            for a, b in window:
                over = [s for s, e, _ in base if s < b and a < e]
                tags.append(_OUTSIDE if not over else _BEGIN if min(over) >= a else _INSIDE)
            for hide in (False, True):
                rows.append({"features": _features(text, window, _whole_text(text, len(windows)), hide), "tags": tags})
        out.append(rows)
    return pa.array(out, pa.list_(pa.struct([("features", pa.list_(pa.list_(pa.int32()))), ("tags", pa.list_(pa.int32()))])))


class Field:
    """Weights of a linear-chain conditional random field over the tags outside, begin and inside."""

    def __init__(self):
        self.emit = np.zeros((WIDTH, 3))
        self.move = np.zeros((3, 3))
        self.move[_OUTSIDE, _INSIDE] = -1e6  # nothing continues that hasn't begun
        self.start = np.array([0.0, 0.0, -1e6])

    def scores(self, windows: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores (window, token, tag), padded to the longest window, and the mask of real tokens."""
        mask = np.arange(max(map(len, windows))) < np.array([len(w) for w in windows])[:, None]
        out = np.zeros((*mask.shape, 3))
        out[mask] = self.emit[np.array([f for w in windows for f in w])].sum(1)
        return out, mask

    def fit(self, windows: list[list[list[int]]], tags: list[list[int]], steps: int = 80, rate: float = 0.3, decay: float = 1e-3) -> "Field":
        """Maximise the conditional likelihood by full-batch AdaGrad on forward-backward expectations."""
        if not windows:
            self.start[_BEGIN] = -1e6
            return self
        order = sorted(range(len(windows)), key=lambda i: len(windows[i]))
        windows, tags = [windows[i] for i in order], [tags[i] for i in order]
        flat = np.array([f for w in windows for f in w])
        pairs = np.zeros((3, 3))
        first = np.bincount([t[0] for t in tags], minlength=3)
        for t in tags:
            np.add.at(pairs, (t[:-1], t[1:]), 1)
        gold = np.eye(3)[[x for t in tags for x in t]]
        lengths = np.array([len(w) for w in windows])
        # Windows of similar length are padded together, so that a long one doesn't widen all others.
        parts, stop = [], 0
        for part in np.split(lengths, np.flatnonzero(np.diff(np.log2(lengths).astype(int))) + 1):
            start, stop = stop, stop + part.sum()
            parts.append((part, np.arange(part.max()) < part[:, None], flat[start:stop]))
        squares = [np.full_like(x, 1e-8) for x in (self.emit, self.move, self.start)]
        for _ in range(steps):
            moved, begun, chances = np.zeros((3, 3)), np.zeros(3), []
            for part, mask, features in parts:
                score = np.zeros((*mask.shape, 3))
                score[mask] = self.emit[features].sum(1)
                n, size, _ = score.shape
                alpha, beta = np.zeros_like(score), np.zeros_like(score)
                alpha[:, 0] = self.start + score[:, 0]
                for i in range(1, size):
                    step = np.logaddexp.reduce(alpha[:, i - 1, :, None] + self.move, 1) + score[:, i]
                    alpha[:, i] = np.where(mask[:, i, None], step, alpha[:, i - 1])
                for i in range(size - 2, -1, -1):
                    step = np.logaddexp.reduce(self.move + (score[:, i + 1] + beta[:, i + 1])[:, None], 2)
                    beta[:, i] = np.where(mask[:, i + 1, None], step, 0)
                total = np.logaddexp.reduce(alpha[np.arange(n), part - 1], 1)
                chance = np.exp(alpha + beta - total[:, None, None])
                for i in range(1, size):
                    both = alpha[:, i - 1, :, None] + self.move + (score[:, i] + beta[:, i])[:, None] - total[:, None, None]
                    moved += np.exp(both[mask[:, i]]).sum(0)
                chances.append(chance[mask])
                begun += chance[:, 0].sum(0)
            gradient = np.zeros_like(self.emit)
            error = gold - np.concatenate(chances)
            for k in range(flat.shape[1]):
                np.add.at(gradient, flat[:, k], error)
            for x, g, s in zip((self.emit, self.move, self.start),
                               (gradient, pairs - moved, first - begun), squares):
                g = np.where(x > -1e5, g - decay * len(flat) * x * 0.01, 0)
                s += g * g
                x += rate * g / np.sqrt(s)
        return self

    def decode(self, windows: list[list[list[int]]]) -> list[tuple[list[int], np.ndarray]]:
        """Viterbi tags of each window and each token's score over being outside."""
        score, mask = self.scores(windows)
        n, size, _ = score.shape
        best, back = self.start + score[:, 0], np.zeros((n, size, 3), int)
        for i in range(1, size):
            each = best[:, :, None] + self.move
            back[:, i] = np.where(mask[:, i, None], each.argmax(1), [_OUTSIDE, _BEGIN, _INSIDE])
            best = np.where(mask[:, i, None], each.max(1) + score[:, i], best)
        tags = np.zeros((n, size), int)
        tags[:, -1] = best.argmax(1)
        for i in range(size - 1, 0, -1):
            tags[:, i - 1] = back[np.arange(n), i, tags[:, i]]
        over = np.take_along_axis(score, tags[..., None], 2)[..., 0] - score[..., _OUTSIDE]
        return [(tags[k, :m].tolist(), over[k, :m]) for k, m in enumerate(mask.sum(1))]


def learn_field(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Fit the random field on the windows of at most ``sample`` documents (doc_id, text)."""
    rows = bounded_sample(docs, "doc_id", sample).select(F.explode(_examples(F.col("text"))).alias("x")).select("x.*").toPandas()
    return Field().fit([[list(t) for t in w] for w in rows["features"]], [list(t) for t in rows["tags"]])


def _learned_spans(text: str, field: Field) -> list[tuple[int, int]]:
    windows = _windows(text)
    if not windows:
        return []
    whole, values, found = _whole_text(text, len(windows)), set(_values(text)), []
    for window, (tags, over) in zip(windows, field.decode([_features(text, w, whole) for w in windows])):
        begins = [i for i, tag in enumerate(tags) if tag == _BEGIN]
        for i in begins:
            end = i + 1
            while end < len(tags) and tags[end] == _INSIDE:
                end += 1
            span = (window[i][0], window[end - 1][1])
            if over[i:end].mean() >= MIN_MARGIN and not values.isdisjoint(window[i:end]):
                found.append(span)
    return found


def find_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``secrets`` to ``docs``: kind, start and end of every secret, by start and then by kind."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf(returnType=_SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = []
            for value in column:
                text = value.as_py() or ""
                base = base_spans(text)
                more = [(s, e, LEARNED_KIND) for s, e in _learned_spans(text, shared.value)
                        if not any(s < f and b < e for b, f, _ in base)]
                out.append([{"kind": k, "start": s, "end": e} for s, e, k in sorted(base + more, key=lambda x: x[0])])
            yield pa.array(out, _ARROW_SPANS)

    return docs.withColumn("secrets", spans(F.col("text")))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed formats, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_field(docs)).drop("text")
    counts = [count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"] != LEARNED_KIND)
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
