import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tablelearn.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def plain():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def sample_texts():
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "don't", "é", "123", "...", "日本", "\t ", "'s", " word", "a" * 30, " ", "<|endoftext|>"]
    return [None, "", " ", "x" * 900, " " * 900, *("".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(60)),
            "the same long text " * 40, "the same long text " * 40]


@pytest.mark.parametrize("chunk,overlap", [(150, 60), (50_000, 400)])
def test_ids_equal_encoding_the_whole_text(spark, chunk, overlap):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in bpe.token_digests(docs, RANKS, chunk, overlap).collect()}
    encoding = plain()
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_texts_are_cut_into_pieces(spark):
    codec = bpe.Codec(spark, RANKS)
    docs = spark.createDataFrame([("k", "some words that go on " * 50)], "key string, text string")
    plan = bpe._encode_long(docs, codec, 150, 60)
    assert len(plan.collect()[0]["ids"]) == 4 * len(plain().encode_ordinary("some words that go on " * 50))


def test_every_document_of_the_tables_decodes_to_its_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in docs.collect()}
    assert {r["doc_id"]: r["decoded_sha256"] for r in bpe.token_round_trip(spark, sf001).collect()} == texts
