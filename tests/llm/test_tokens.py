import hashlib
import os
import tracemalloc

import tiktoken
import tiktoken.load
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import pyarrow as pa
from sparkyard.llm import tokens as T

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
RANKS = tiktoken.load.load_tiktoken_bpe(VOCABULARY)
REFERENCE = tiktoken.Encoding("own", pat_str=T.PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = T.Encoder(RANKS)


def encode(texts):
    ids, edges = ENCODER.encode(pa.array(texts, pa.string()))(0, len(texts))
    return [ids[a:b].tolist() for a, b in zip(edges, edges[1:])]


def test_every_character_beside_spaces_letters_and_digits():
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or c % 97 == 0)]
    texts = [f"a{c} {c}1{c}{c}. \n{c} b" for c in chars]
    assert encode(texts) == [REFERENCE.encode_ordinary(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aeabnt 's  é\n.,1", max_size=60), max_size=6))
def test_random_texts(texts):
    assert encode(texts) == [REFERENCE.encode_ordinary(t) for t in texts]


def test_merges_of_lower_rank_go_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"abc": 257, b"ab": 258, b"aa": 259, b"aab": 260, b"ca": 261}
    reference = tiktoken.Encoding("own", pat_str=T.PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = [bytes(b"abc"[i // 3 ** k % 3] for k in range(8)) for i in range(3 ** 8)]
    ids, lengths = T.Merges(ranks).replay(words)
    at = 0
    for word, n in zip(words, lengths):
        assert ids[at:at + n].tolist() == reference.encode_ordinary(word.decode())
        at += n


def test_long_words_null_and_empty_texts_round_trip(spark):
    rows = [(1, "x" * 20_000 + " " * 900 + "end", "a"), (2, None, "b"), (3, "", None), (None, "<|endoftext|> ünï", "c"), (1, "x y", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    ranks = spark.sparkContext.broadcast(T.read_ranks(spark, VOCABULARY))
    got = T.decode_ids(T.encode_texts(df, ranks), ranks).collect()
    assert [(r["doc_id"], bytes(r["decoded"]).decode()) for r in got] == [(r[0], r[1] or "") for r in rows]
    assert [list(r["token_ids"]) for r in got] == [REFERENCE.encode_ordinary(r[1] or "") for r in rows]
    assert T.encode_texts(df.limit(0), ranks).count() == 0


def test_blocks_and_decoding_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(T, "_BLOCK", 1000)
    texts = ["été " * 2000 + "x" * 3000 + " end", None, "", "a  b", "ü"]
    got = encode(texts)
    assert got == [REFERENCE.encode_ordinary(t or "") for t in texts]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, bytes string")
    rows = T.encode_texts(df, spark.sparkContext.broadcast(RANKS), decoded="bytes").orderBy("doc_id").collect()
    assert [list(r["token_ids"]) for r in rows] == got
    assert [bytes(r["bytes"]).decode() for r in rows] == [t or "" for t in texts]
    missing = spark.createDataFrame([(None,), ([],), ([got[4][0]],)], "token_ids array<int>")
    assert [r["decoded"] for r in T.decode_ids(missing, spark.sparkContext.broadcast(RANKS)).collect()][:2] == [None, b""]


def test_stored_documents_match(spark, sf0001):
    got = T.document_tokens(spark, sf0001, VOCABULARY).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", F.col("text")).collect()}
    for r in got:
        ids = REFERENCE.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_merging_needs_little_memory_beside_the_words():
    words = [f" {k:x}{k * 7919:x}".encode() for k in range(60_000)]
    tracemalloc.start()
    try:
        ids, lengths = ENCODER.merges.replay(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == lengths.sum()
    assert peak < 60 * sum(map(len, words))
