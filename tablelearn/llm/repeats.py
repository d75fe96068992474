"""Remove passages that repeat anywhere in the corpus, by a sparse suffix array of anchors.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts somewhere else. Every
such string holds an anchor: the place of its least hash of ``GRAM`` bytes, which depends on the
string alone and so is the same wherever the string stands. Only suffixes at anchors are sorted:

1. Anchors are counted by the bytes at them and by their whole surroundings, as hashes. Surroundings
   that repeat are removed whole; anchors whose bytes occur once are done.
2. What remains are the edges of repeated passages. Their suffixes are sorted deep-shallow: a
   multikey sort on words of eight bytes down to ``GRAM`` bytes, then a blind trie for each
   group that still ties. A branching point of the trie is the length that its suffixes share, and the
   text before the anchors, compared among those suffixes, tells how far the repeat reaches back.

Texts are read three times. Surroundings are short, so no group ever holds whole texts. Null and
empty texts have nothing to remove. Equal texts count as repeats of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm import texts
from tablelearn.session import run_folder, write_table

LENGTH = 200
GRAM = 32
_PLACE = np.uint64((1 << 31) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Position, gram hash, hash of the surroundings, and their start and end, of every anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.view(np.uint64), none.view(np.uint64), none, none
    sums = texts.prefix_hashes(data, lower=False)
    places = np.arange(len(data) - GRAM + 1)
    grams = texts.range_hashes(sums, places, places + GRAM)
    least, width = (grams & ~_PLACE) | places.astype(np.uint64), 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[:len(least)] == rows[LENGTH - 1:]
    at = np.unique(least[inside] & _PLACE).astype(np.int64)
    starts = np.maximum(offsets[rows[at]], at - (LENGTH - GRAM))
    ends = np.minimum(offsets[rows[at] + 1], at + LENGTH)
    around = texts.mix(texts.range_hashes(sums, starts, ends) + ((at - starts) * 1024 + ends - starts).astype(np.uint64))
    return at, grams[at], around, starts, ends


def _postings(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all anchors, dealt to buckets by gram; repeats in the same text, or a copy of it, become one with a mark."""
    for batch in batches:
        keys, parts = batch["key"].to_numpy(), []
        for first, data, offsets in texts.slices(batch["text"]):
            at, grams, around, _, _ = anchors(data, offsets)
            parts.append(np.rec.fromarrays([around, keys[first + np.searchsorted(offsets, at, "right") - 1], grams], names="around,key,gram"))
        if not parts:
            continue
        found = np.concatenate(parts)
        order = np.lexsort((found["key"], found["around"]))
        found = found[order]
        new = np.ones(len(found), bool)
        new[1:] = (found["around"][1:] != found["around"][:-1]) | (found["key"][1:] != found["key"][:-1])
        starts = np.flatnonzero(new)
        many = np.diff(np.append(starts, len(found))) > 1
        found = found[starts]
        bucket = (found["gram"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        ids, begins = np.unique(bucket[order], return_index=True)
        pieces = np.split(order, begins[1:])
        packed = [pa.array([np.ascontiguousarray(column[p]).tobytes() for p in pieces][:len(ids)], pa.binary())
                  for column in (found["gram"], found["around"], found["key"], many)]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *packed], ["bucket", "gram", "around", "key", "many"])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _judge(table: pa.Table) -> pa.Table:
    """Per text: surroundings that repeat, and those to compare because their gram repeats elsewhere."""
    gram, around, key = _joined(table, "gram", np.uint64), _joined(table, "around", np.uint64), _joined(table, "key", np.int64)
    seen = 1 + _joined(table, "many", bool).astype(np.int64)
    order = np.lexsort((key, around, gram))
    gram, around, key, seen = gram[order], around[order], key[order], seen[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])[:len(gram)]
    new = new_gram | np.append(True, around[1:] != around[:-1])[:len(gram)]
    kind = np.cumsum(new) - 1
    repeated = np.bincount(kind, seen) > 1
    group = np.cumsum(new_gram) - 1
    kinds = np.bincount(group[new])
    alone = np.bincount(group[new], ~repeated) > 0  # groups with surroundings that occur once
    whole = repeated[kind]
    compare = new & (kinds > 1)[group] & alone[group]
    order = np.argsort(key, kind="stable")
    order = order[(whole | compare)[order]]
    keys, starts = np.unique(key[order], return_index=True)
    pieces = np.split(order, starts[1:])[:len(keys)]
    return pa.table({"key": keys, "whole": pa.array([around[p[whole[p]]].tobytes() for p in pieces], pa.binary()),
                     "compare": pa.array([around[p[compare[p]]].tobytes() for p in pieces], pa.binary())})


def _surroundings(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The text before and from each anchor that is to be compared, once for each text of a batch."""
    for batch in batches:
        keys, out = batch["key"].to_numpy(), []
        wanted = np.unique(np.frombuffer(b"".join(x for row in batch["compare"].to_pylist() for x in row), np.uint64))
        for first, data, offsets in texts.slices(batch["text"]):
            at, gram, around, starts, ends = anchors(data, offsets)
            chosen = np.flatnonzero(np.isin(around, wanted))
            chosen = chosen[np.unique(around[chosen], return_index=True)[1]]
            raw = data.tobytes()
            row = first + np.searchsorted(offsets, at, "right") - 1
            out += [(int(gram[i] % np.uint64(buckets)), int(keys[row[i]]), int(around[i].view(np.int64)), raw[starts[i]:at[i]], raw[at[i]:ends[i]])
                    for i in chosen]
        names = ["bucket", "key", "around", "before", "suffix"]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*out) if out else [[]] * 5, (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two strings."""
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (different.bit_length() + 7) // 8


def blind_trie(suffixes: list[bytes]) -> Iterator[tuple[int, list[int]]]:
    """Every branching point of the suffixes' trie: the length that its suffixes share, and which they are.

    Inner nodes hold a depth and one child for each byte that follows there. A suffix is sent down
    by those bytes alone, and one comparison with the leaf it reaches tells where it branches off.
    """
    def byte(i: int, depth: int) -> int:
        return suffixes[i][depth] if depth < len(suffixes[i]) else -1 - i  # ends differ from all else

    root: int | list = 0
    for i in range(1, len(suffixes)):
        path, node = [], root
        while isinstance(node, list):
            path.append(node)
            node = node[1].get(byte(i, node[0])) if byte(i, node[0]) in node[1] else next(iter(node[1].values()))
        shared = _common(suffixes[i], suffixes[node])
        above = [x for x in path if x[0] < shared]
        if len(above) < len(path) and path[len(above)][0] == shared:
            path[len(above)][1][byte(i, shared)] = i
            continue
        below = path[len(above)] if len(above) < len(path) else node
        new = [shared, {byte(node, shared): below, byte(i, shared): i}]
        if above:
            above[-1][1][byte(i, above[-1][0])] = new
        else:
            root = new
    nodes = [root] if isinstance(root, list) else []
    for x in nodes:
        nodes += [c for c in x[1].values() if isinstance(c, list)]
    leaves: dict[int, list[int]] = {}
    for x in reversed(nodes):
        leaves[id(x)] = [i for c in x[1].values() for i in (leaves[id(c)] if isinstance(c, list) else [c])]
        yield x[0], leaves[id(x)]


def repeat_reach(before: list[bytes], suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and from each anchor lie in strings of ``LENGTH`` bytes that repeat around another anchor."""
    back, ahead = np.zeros(len(suffixes), np.int64), np.zeros(len(suffixes), np.int64)
    words = np.frombuffer(b"".join(s[:GRAM].ljust(GRAM, b"\0") for s in suffixes), ">u8").reshape(-1, GRAM // 8)
    order = np.lexsort(words.T[::-1])
    ties = np.flatnonzero((words[order][1:] != words[order][:-1]).any(1)) + 1
    turned = [b[::-1] for b in before]
    for group in np.split(order, ties):
        if len(group) < 2:
            continue
        group = group.tolist()
        for depth, members in blind_trie([suffixes[i] for i in group]):
            near = sorted((group[i] for i in members), key=turned.__getitem__)
            common = [0, *(_common(turned[a], turned[b]) for a, b in zip(near, near[1:])), 0]
            for k, i in enumerate(near):
                reach = max(common[k], common[k + 1])
                if reach + depth >= LENGTH:
                    back[i], ahead[i] = max(back[i], reach), max(ahead[i], depth)
    return back, ahead


def _compare(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    _, first = np.unique(table["around"].to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    back, ahead = repeat_reach(table["before"].to_pylist(), table["suffix"].to_pylist())
    hit = np.flatnonzero(ahead)
    return pa.table({"key": table["key"].to_numpy()[hit], "around": table["around"].to_numpy()[hit], "back": back[hit], "ahead": ahead[hit]})


_RESULT = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     ("kept_sha256", pa.string())])


@F.arrow_udf(returnType=T.StructType([
    T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))), T.StructField("kept_sha256", T.StringType())]))
def _removed(column: pa.Array, whole: pa.Array, edges: pa.Array) -> pa.Array:
    out = []
    for first, data, offsets in texts.slices(column):
        last = first + len(offsets) - 1
        full = np.frombuffer(b"".join(x for row in whole[first:last].to_pylist() for x in row or ()), np.uint64)
        part = np.array([(e["around"], e["back"], e["ahead"]) for row in edges[first:last].to_pylist() for e in row or ()], np.int64).reshape(-1, 3)
        cover = np.zeros(len(data) + 1, np.int32)
        if len(full) or len(part):
            at, _, around, starts, ends = anchors(data, offsets)
            hit = np.isin(around, full)
            np.add.at(cover, starts[hit], 1)
            np.add.at(cover, ends[hit], -1)
            part = part[np.argsort(part[:, 0].view(np.uint64))] if len(part) else np.array([[0, 0, 0]])
            known = np.ascontiguousarray(part[:, 0]).view(np.uint64)
            place = np.minimum(np.searchsorted(known, around), len(known) - 1)
            hit = known[place] == around
            np.add.at(cover, at[hit] - part[place[hit], 1], 1)
            np.add.at(cover, at[hit] + part[place[hit], 2], -1)
        gone = np.cumsum(cover[:-1]) > 0
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
            kept = data[a:b] if not len(edge) else data[a:b][~gone[a:b]]
            out.append({"n_bytes": b - a, "removed": [{"start": s, "end": e} for s, e in edge.tolist()],
                        "kept_sha256": hashlib.sha256(kept.tobytes()).hexdigest()})
    return pa.array(out, _RESULT)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``found``, the size in bytes, the byte ranges to remove and a digest of the rest."""
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text").withColumn("key", F.xxhash64("text"))
    postings = docs.select("key", "text").mapInArrow(
        lambda b: _postings(b, buckets), "bucket int, gram binary, around binary, key binary, many binary")
    marks = postings.groupBy("bucket").applyInArrow(_judge, "key long, whole binary, compare binary").groupBy("key").agg(
        F.collect_list(F.when(F.octet_length("whole") > 0, F.col("whole"))).alias("whole"),
        F.collect_list(F.when(F.octet_length("compare") > 0, F.col("compare"))).alias("compare"))
    marks = write_table(marks, f"{folder}/marks")
    edges = (docs.join(marks.where(F.size("compare") > 0).select("key", "compare").hint("merge"), "key").select("key", "text", "compare")
             .mapInArrow(lambda b: _surroundings(b, buckets), "bucket int, key long, around long, before binary, suffix binary")
             .groupBy("bucket").applyInArrow(_compare, "key long, around long, back long, ahead long")
             .groupBy("key").agg(F.collect_list(F.struct("around", "back", "ahead")).alias("edges")))
    cover = write_table(marks.select("key", "whole").join(edges, "key", "full_outer"), f"{folder}/cover")
    return docs.join(cover.hint("merge"), "key", "left").select("doc_id", _removed("text", "whole", "edges").alias("found"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated passages, in how many runs, and a digest of the rest."""
    found = find_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    length = F.aggregate("found.removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("found.n_bytes").alias("n_bytes"), length.alias("n_removed"),
                        F.size("found.removed").cast("long").alias("n_spans"), F.col("found.kept_sha256").alias("kept_sha256"))
