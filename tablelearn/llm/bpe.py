"""Byte-level BPE encoding of whole texts by a rank file, and decoding back to bytes.

Texts of up to ``CHUNK`` characters are encoded where they are read. A longer text becomes
overlapping chunks that are pre-tokenised in parallel. The split pattern looks at what follows and
never at what came before, so two neighbouring chunks agree on everything after the first boundary
that both see in their overlap; the text is cut there, the pieces are encoded in parallel, and
their ids are joined in order. A text without such a boundary in one of its overlaps (a single
word longer than the overlap, say) is encoded as one piece. Equal long texts are encoded once.

Null counts as empty text and has no ids. Ids are returned as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.texts import release_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK = 50_000
OVERLAP = 400


class Codec:
    """Encoding and decoding columns for one rank file, which the driver reads and broadcasts."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf(returnType="binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _encoding(ranks.value, pattern)
            for column in batches:
                yield pa.array([encoding.encode_to_numpy(x.as_py() or "", disallowed_special=()).astype("<u4").tobytes()
                                for x in column], pa.binary())
                release_memory()

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf(returnType="binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _encoding(ranks.value, pattern)
            for column in batches:
                yield pa.array([encoding.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in column],
                               pa.binary())
                release_memory()

        return decoded(ids)


def _encoding(ranks: dict[bytes, int], pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _boundaries(pattern: str, chunk: int, overlap: int):
    """Column function: where pre-tokens begin in the first and in the last ``overlap`` characters of a chunk.

    A boundary counts only between ASCII characters that every Unicode version classes alike, and
    only if the characters after it are all in the chunk's overlap.
    """
    @F.arrow_udf(returnType="struct<head:array<int>,tail:array<int>>")
    def found(column: pa.Array) -> pa.Array:
        import regex

        split, out = regex.compile(pattern), []
        for text in column.to_pylist():
            at = [m.start() for m in split.finditer(text) if 0 < m.start() < len(text) - overlap // 4]
            at = [i for i in at if text[i - 1:i + 2].isascii() and text[i] == " " and not text[i - 1].isspace()]
            out.append({"head": [i for i in at if i < overlap], "tail": [i - chunk for i in at if i >= chunk]})
        return pa.array(out, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return found


def _encode_long(texts: DataFrame, codec: Codec, chunk: int, overlap: int) -> DataFrame:
    """(key, ids) for a table (key, text) of texts longer than ``chunk``, one row each."""
    last = F.floor((F.char_length("text") - 1) / chunk).cast("int")
    starts = F.transform(F.sequence(F.lit(0), last), lambda i: i * chunk)
    chunks = texts.select("key", F.posexplode(F.transform(starts, lambda s: F.substring(F.col("text"), s + 1, F.lit(chunk + overlap)))))
    spread = chunks.repartition("key", "pos")
    seen = spread.select("key", "pos", _boundaries(codec._pattern, chunk, overlap)(F.col("col")).alias("at"))
    agreed = F.transform(F.sequence(F.lit(1), F.size("seen") - 1), lambda i: F.array_min(
        F.array_intersect(F.col("seen")[i - 1]["at"]["tail"], F.col("seen")[i]["at"]["head"])) + i * chunk)
    cuts = (seen.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("pos", "at"))).alias("seen"))
            .select("key", F.when(F.size("seen") > 1, agreed).otherwise(F.array().cast("array<int>")).alias("cuts")))
    cuts = cuts.withColumn("cuts", F.when(F.exists("cuts", lambda c: c.isNull()), F.array().cast("array<int>")).otherwise(F.col("cuts")))
    begins = F.concat(F.array(F.lit(0)), "cuts")
    ends = F.concat(F.col("cuts"), F.array(F.char_length("text")))
    pieces = texts.join(cuts, "key").select("key", F.posexplode(F.zip_with(
        begins, ends, lambda b, e: F.substring(F.col("text"), b + 1, e - b)))).repartition("key", "pos")
    ids = pieces.select("key", "pos", codec.encode(F.col("col")).alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", F.hex("ids").alias("ids"))))
    return ids.groupBy("key").agg(F.unhex(F.array_join(F.transform(ordered, lambda x: x["ids"]), "")).alias("ids"))


def encode_texts(docs: DataFrame, codec: Codec, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Add ``token_ids`` (binary) to ``docs``, in place of a column of that name; all other columns and rows stay."""
    docs = docs.drop("token_ids")
    long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = docs.where(~long).withColumn("token_ids", codec.encode(F.col("text")))
    longer = docs.where(long).withColumn("_key", F.sha2("text", 256))
    once = longer.groupBy(F.col("_key").alias("key")).agg(F.first("text").alias("text"))
    ids = _encode_long(once, codec, chunk, overlap).select(F.col("key").alias("_key"), F.col("ids").alias("token_ids"))
    return short.unionByName(longer.join(ids, "_key").drop("_key"))


def token_digests(docs: DataFrame, rank_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row of ``docs``: doc_id, number of tokens, and digests of the ids and of the bytes they decode to."""
    codec = Codec(docs.sparkSession, rank_file)
    encoded = encode_texts(docs.select("doc_id", "text"), codec, chunk, overlap)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(codec.decode(F.col("token_ids")), 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every document, by the ranks in the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
