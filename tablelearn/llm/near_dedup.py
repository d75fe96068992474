"""Similarity join of documents on word shingles, by adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least 0.75.
If all shingles have one global order, linked documents share at least m shingles among the first
``n - ceil(0.75 n) + m`` of each, for any m. The join uses this in rounds. A first round takes short
prefixes of all documents. Documents that share too few prefix shingles with any others can't be
linked and leave; the rest, whose candidates cost more, get a longer prefix and must share
correspondingly more. For these, the frequency of every shingle is counted and rare shingles come
first in the order, so shared boilerplate hardly ever makes a candidate.

What remains falls into small clusters of documents that share a prefix shingle. The full sets of
each cluster are brought together once and compared exactly; a large cluster is cut into blocks
and every pair of blocks is one task. A task emits a spanning forest of its links, never all pairs.
Documents with equal sets are one node throughout.

Null and empty texts have no shingles and link with nothing. Rows that repeat a doc_id are one
node if their sets are equal. Rows without an id have component_id null, unless a linked row has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm import texts
from tablelearn.llm.components import connected_components
from tablelearn.session import run_folder, write_table

SHINGLE = 5
#: Linked when PERCENT * union <= 100 * intersection.
PERCENT = 75
#: One more shared shingle is asked for, per so many shingles of the set, in the first and in the second round.
FIRST_SHARE, LATER_SHARE = 8, 4
#: Largest number of documents of a cluster in one block.
BLOCK = 2048


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, set size of each row, the rows' distinct shingle hashes in ascending order)."""
    for first, data, offsets in texts.slices(column):
        starts, ends, rows = texts.word_spans(data, offsets, texts.SPACED)
        words = texts.range_hashes(texts.prefix_hashes(data), starts, ends)
        whole = rows[:max(0, len(rows) - SHINGLE + 1)] == rows[SHINGLE - 1:] if len(rows) >= SHINGLE else np.zeros(0, bool)
        hashes, owners = [texts.gram_hashes(words, SHINGLE)[whole]], [rows[:len(whole)][whole]]
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        begins = np.cumsum(counts) - counts
        for n in range(1, SHINGLE):  # shorter texts are one shingle
            short = np.flatnonzero(counts == n)
            if len(short):
                hashes.append(texts.mix(texts.gram_hashes(words, n)[begins[short]] + np.uint64(n)))
                owners.append(short)
        found, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield first, np.bincount(owner[new], minlength=len(offsets) - 1), found[new]


def _set_keys(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One identifier for each set; equal sets have equal ones."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(texts.mix(hashes + np.uint64(1)), out=sums[1:])
    ends = np.cumsum(sizes)
    return texts.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


_SIZE = pa.struct([("n", pa.int64()), ("key", pa.int64())])


@F.arrow_udf(returnType=T.StructType([T.StructField("n", T.LongType()), T.StructField("key", T.LongType())]))
def _set_size(column: pa.Array) -> pa.Array:
    sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, n, hashes in shingle_sets(column):
        sizes.append(n)
        keys.append(_set_keys(n, hashes))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys))], fields=list(_SIZE))


def _needed(n: np.ndarray) -> np.ndarray:
    return -(-n * PERCENT // 100)


def _dealt(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Shingles and the keys of their sets, dealt to buckets of shingles, one packed row for each."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    hashes, owners = hashes[order], owners[order]
    ids, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(hashes))
    return pa.RecordBatch.from_arrays([
        pa.array(ids), pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([owners[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["bucket", "hashes", "keys"])


def _prefix_lengths(sizes: np.ndarray, share: int) -> np.ndarray:
    return np.where(sizes > 0, sizes - _needed(sizes) + 1 + sizes // share, 0)


_POSTINGS = "bucket int, hashes binary, keys binary"


def _groups(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Shingles and keys sorted by shingle without repeats, and the start and size of each shingle's group."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
    hashes, keys = hashes[new], keys[new]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(keys) else np.zeros(0, np.int64)
    return hashes, keys, starts, np.diff(np.append(starts, len(keys)))


def _shared_counts(table: pa.Table) -> pa.Table:
    """How many of each set's shingles in a bucket another set has as well."""
    _, keys, _, sizes = _groups(table)
    found, n = np.unique(keys[np.repeat(sizes, sizes) > 1], return_counts=True)
    return pa.table({"key": found, "shared": n})


def _stars(table: pa.Table) -> pa.Table:
    """Edges from the sets of each shingle to the smallest of them."""
    _, keys, starts, sizes = _groups(table)
    pairs = np.stack([keys, np.repeat(keys[starts], sizes)], 1)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _frequencies(table: pa.Table) -> pa.Table:
    """The shingles of a bucket that several sets have, once for each of these sets, and in how many sets each occurs."""
    hashes, keys, _, sizes = _groups(table)
    counts = np.repeat(sizes, sizes)
    order = np.argsort(keys, kind="stable")
    order = order[counts[order] > 1]
    return pa.table({"key": keys[order], "hash": hashes[order].view(np.int64), "count": counts[order]})


def _rare_prefixes(table: pa.Table, buckets: int) -> pa.Table:
    """Shared shingles in the prefixes of sets that may have a partner, with rare shingles first in the global order.

    A row of count 0 holds the size of its set in place of a shingle.
    """
    keys, hashes, counts = (table[name].to_numpy() for name in ("key", "hash", "count"))
    order = np.lexsort((hashes, counts, keys))
    keys, hashes, counts = keys[order], hashes[order], counts[order]
    new = np.append(True, keys[1:] != keys[:-1])
    n, owners = hashes[new], np.cumsum(new) - 1
    keys, hashes, owners = (x[counts > 0] for x in (keys, hashes, owners))
    shared = np.bincount(owners, minlength=len(n))
    needed, alone = _needed(n), n - shared  # shingles of one set only come first
    length = n - needed + 1 - alone
    length[length + n // LATER_SHARE < 1 + needed // LATER_SHARE] = 0
    position = np.arange(len(keys)) - np.repeat(np.cumsum(shared) - shared, shared)
    chosen = position < length[owners]
    return pa.Table.from_batches([_dealt(hashes[chosen].view(np.uint64), keys[chosen], buckets)])


def _links(table: pa.Table) -> pa.Table:
    """A spanning forest of the links among all sets of ``table``."""
    table = table.combine_chunks()
    keys, first = np.unique(table["key"].to_numpy(), return_index=True)
    sizes = table["n"].to_numpy()[first]
    order = np.argsort(sizes, kind="stable")
    keys, first, sizes = keys[order], first[order], sizes[order]
    sets = [np.frombuffer(table["hashes"][int(i)].as_py(), np.uint64) for i in first]
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(tokens.max() + 1, np.int32)
    left, left_tokens = np.arange(len(keys)), tokens  # sets that no tree has reached, by size
    edges = []
    while len(left):
        queue, left_tokens, left = [int(left[0])], left_tokens[sizes[left[0]]:], left[1:]
        while queue and len(left):
            x = queue.pop()
            own = tokens[ends[x] - sizes[x]:ends[x]]
            mark[own] = 1
            starts = np.cumsum(sizes[left]) - sizes[left]
            lo, hi = np.searchsorted(sizes[left], [-(-sizes[x] * PERCENT // 100), sizes[x] * 100 // PERCENT + 1])
            near = np.zeros(len(left), bool)
            if lo < hi:
                end = starts[hi] if hi < len(left) else len(left_tokens)
                both = np.add.reduceat(mark[left_tokens[starts[lo]:end]], starts[lo:hi] - starts[lo])
                near[lo:hi] = 100 * both >= PERCENT * (sizes[x] + sizes[left[lo:hi]] - both)
            mark[own] = 0
            if near.any():
                edges += [(int(keys[x]), int(keys[y])) for y in left[near]]
                queue += left[near].tolist()
                left_tokens = left_tokens[~np.repeat(near, sizes[left])]
                left = left[~near]
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def _compare_clusters(sets: DataFrame, clusters: DataFrame, block: int) -> DataFrame:
    """Links (a, b) among the sets of each cluster (node, root)."""
    blocks = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = sets.join(clusters.join(blocks, "root"), sets["key"] == clusters["node"]).withColumn("own", F.pmod("key", "blocks").cast("int"))
    # Each pair of blocks is one group; a single block is a group of its own.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (F.col("blocks") == 1) | (i != F.col("own")))
    dealt = placed.select("key", "n", "hashes", "root", "own", F.explode(others).alias("other"))
    return (dealt.select("key", "n", "hashes", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .groupBy("root", "i", "j").applyInArrow(lambda t: _links(t), "a long, b long"))


def link_documents(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest linked doc_id."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-copies")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    sizes = write_table(docs.select("doc_id", _set_size("text").alias("s")).select("doc_id", "s.*"), f"{folder}/sizes")

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            parts = [(n, h) for _, n, h in shingle_sets(batch["text"])] or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            n, hashes = (np.concatenate(x) for x in zip(*parts))
            keys = _set_keys(n, hashes)
            keep = np.zeros(len(keys), bool)
            keep[np.unique(keys, return_index=True)[1]] = True  # copies of a batch count once
            keep &= n > 0
            yield keys[keep], n[keep], hashes[np.repeat(keep, n)]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, hashes in of_texts(batches):
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(
                [hashes[e - m:e].tobytes() for e, m in zip(ends, n)], pa.binary())], ["key", "n", "hashes"])

    def first_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, hashes in of_texts(batches):
            length = _prefix_lengths(n, FIRST_SHARE)
            position = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
            yield _dealt(hashes[position < np.repeat(length, n)], np.repeat(keys, length), buckets)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64)
            yield _dealt(hashes, np.repeat(batch["key"].to_numpy(), batch["n"].to_numpy()), buckets)

    nodes = sizes.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"))
    shared = (docs.select("text").mapInArrow(first_prefixes, _POSTINGS).groupBy("bucket").applyInArrow(_shared_counts, "key long, shared long")
              .groupBy("key").agg(F.sum("shared").alias("shared")))
    least = F.floor(F.ceil(F.col("n") * PERCENT / 100) / FIRST_SHARE) + 1  # a partner may be a quarter smaller
    found = nodes.join(shared, "key").where(F.col("shared") >= least).select("doc_id").distinct()
    sets = write_table(docs.join(found.hint("merge"), "doc_id", "left_semi").select("text").mapInArrow(
        packed, "key long, n long, hashes binary"), f"{folder}/sets")

    # One row for each shared shingle of a set: as many for any number of buckets.
    shared = sets.mapInArrow(whole_sets, _POSTINGS).groupBy("bucket").applyInArrow(_frequencies, "key long, hash long, count long")
    prefixes = shared.unionByName(sets.select("key", F.col("n").alias("hash"), F.lit(0).cast("long").alias("count"))).groupBy(
        F.pmod("key", F.lit(buckets))).applyInArrow(lambda t: _rare_prefixes(t, buckets), _POSTINGS)
    stars = prefixes.groupBy("bucket").applyInArrow(_stars, "a long, b long")
    links = _compare_clusters(sets, connected_components(stars), block)
    linked = connected_components(links)

    rooted = sizes.join(linked, sizes["key"] == linked["node"], "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("root", "key")).alias("root"))
    lowest = rooted.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each component of linked documents.

    Rows are told apart by id and text, so a repeated id takes no other text with it.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    dropped = link_documents(docs.select(own.alias("doc_id"), "text")).where("component_id <> doc_id").select(F.col("doc_id").alias("_own")).distinct()
    return docs.join(dropped, own == F.col("_own"), "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies to which each document belongs."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
