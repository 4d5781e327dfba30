import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkyard.llm import packing as P

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SETTINGS = open(PATH, encoding="utf-8").read()
PLAIN = Tokenizer.from_str(SETTINGS)
PLAIN.encode_special_tokens = True
WORDS = P.WordTokenizer(SETTINGS)


def plain(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 1]


def padded(total, length):
    return 0 if total & (total - 1) == 0 else length - total


def check(rows, texts, length):
    """Every id of every text lies in one piece, and sequences have no gaps; returns tokens and padding."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        ids = plain(texts[doc_id])
        pieces.sort(key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces]])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)} and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            data = np.array(ids[r["start"]:r["start"] + r["length"]], dtype="<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(data) if "ids_crc32" in r else bytes(r["ids"]) == data
    sizes = []
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *[n for _, n in pieces]])[:-1].tolist()
        sizes.append(sum(n for _, n in pieces))
    assert max(sizes) <= length
    return sum(sizes), sum(padded(s, length) for s in sizes)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="aB's é́Σİ\n\t .,!1　<|endoftext|>", max_size=50), max_size=5))
def test_words_are_encoded_as_in_their_text(texts):
    got = WORDS.encode(pa.array(texts, pa.string()))
    assert [got.ids[a:b].tolist() for a, b in zip(got.first, got.first[1:])] == [plain(t) for t in texts]


def test_neighbours_of_every_character():
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or c % 997 == 0)]
    texts = [f"A{c}.H{c}b {c}' {c}x.{c}" for c in chars]
    got = WORDS.encode(pa.array(texts))
    wrong = [t for t, a, b in zip(texts, got.first, got.first[1:]) if got.ids[a:b].tolist() != plain(t)]
    assert wrong == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 60)), min_size=1, max_size=25), st.sampled_from([9, 16]))
def test_cuts_cost_the_least(steps, length):
    places = np.cumsum([0, *[s for s, _ in steps]])
    penalties = np.array([0, *[p for _, p in steps]])
    least = [0]
    for i in range(1, len(places)):
        least.append(min(least[j] + padded(int(places[i] - places[j]), length) for j in range(i) if places[i] - places[j] <= length)
                     + penalties[i] + P.ANOTHER_SEQUENCE)
    cuts = P.plan_cuts(places, penalties, length)
    assert cuts[-1] == places[-1]
    cost = sum(padded(b - a, length) + penalties[places.tolist().index(b)] + P.ANOTHER_SEQUENCE for a, b in zip([0, *cuts], cuts))
    assert cost == least[-1]


def test_long_empty_and_repeated_texts(spark, monkeypatch):
    monkeypatch.setattr(P, "_PLANNED", 3000)
    texts = {1: "word " * 9000, 2: None, 3: "", 4: "x" * 5000, 5: "One. Two! Three?", None: "no id", 6: " \n "}
    texts |= {n: f"A sentence of document {n}. And\nanother." for n in range(10, 400)}
    df = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, length int").coalesce(2)
    shared = spark.sparkContext.broadcast(SETTINGS)
    total, padding = check(P.pack_documents(df, shared, 64).collect(), texts, 64)
    assert padding < 0.05 * total
    assert P.pack_documents(df.limit(0), shared).count() == 0
    twice = P.pack_documents(df.union(df).where("doc_id = 5"), shared)
    assert twice.agg({"length": "sum"}).first()[0] == 2 * len(plain(texts[5]))


def test_stored_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        total, padding = check(P.packed_documents(spark, folder, "file://" + PATH).collect(), texts, P.SEQUENCE_LENGTH)
        assert padding < 0.005 * total


def test_most_sequences_end_with_a_document_or_a_sentence(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ends = good = 0
    stop = {PLAIN.token_to_id(t) for t in (".</w>", "!</w>", "?</w>")}
    for r in P.pack_documents(docs, spark.sparkContext.broadcast(SETTINGS)).collect():
        if r["start"] + r["length"] < r["doc_tokens"]:
            end = r["start"] + r["length"]
            ends += 1
            good += plain(texts[r["doc_id"]])[end - 1] in stop or "\n" in texts[r["doc_id"]]
    assert good > 0.8 * ends
