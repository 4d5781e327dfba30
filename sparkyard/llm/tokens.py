"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A text is cut into words by the vocabulary's split pattern, and words are encoded
independently.  So a block of texts is encoded through its distinct words: all of
them are laid out as one row of bytes, an index holds for every token that a pair
of neighbours can form the positions of such pairs, and the merges are applied in
rank order.  A merge visits only the positions in its entry and updates only the
pairs on either side of them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table
from sparkyard.llm.words import slices, text_bytes

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text that are encoded at a time.
_BLOCK = 2_000_000

# Pairs that are looked up at a time; the tables for it stay small beside the block.
_LOOKUP = 1 << 17


def default_vocabulary() -> str:
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file: local (``file://``) or where Spark reads."""
    if path.startswith("file://"):
        # The vocabulary may lie on the driver's machine alone.
        with open(path.removeprefix("file://")) as file:
            lines = file.read().splitlines()
    else:
        lines = [r["value"] for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


class Merges:
    """The pairs of tokens that form a token, and their replay over many words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_to_token = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], token) for t, token in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        pairs.sort()
        self.pairs = np.array([p for p, _ in pairs], dtype=np.int64)
        self.forms = np.array([t for _, t in pairs], dtype=np.int32)
        # Merging into these tokens can open the way to a merge of lower rank.
        parts = np.maximum(self.pairs >> 32, self.pairs & 0xFFFFFFFF)
        self.hasty = set(parts[parts > self.forms].tolist())

    def formed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or -1."""
        if len(left) > _LOOKUP:
            return np.concatenate([self.formed(left[i:i + _LOOKUP], right[i:i + _LOOKUP])
                                   for i in range(0, len(left), _LOOKUP)])
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.forms[at], np.int32(-1))

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        symbol = self.bytes_to_token[np.frombuffer(b"".join(words), dtype=np.uint8)]
        size = len(symbol)
        # Neighbours within a word. Position ``size`` stands for none; its symbol forms no pair.
        symbol = np.append(symbol, np.int32(-1))
        same, places = word[1:] == word[:-1], np.arange(size + 1, dtype=np.int32)
        after, before = np.full((2, size + 1), size, dtype=np.int32)
        np.copyto(after[:size - 1], places[1:size], where=same)
        np.copyto(before[1:size], places[:size - 1], where=same)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            """Put pairs that begin at ``places`` under the token that they form."""
            places = places[(places < size) & (after[places] < size)]
            tokens = self.formed(symbol[places], symbol[after[places]])
            places, tokens = places[tokens >= 0], tokens[tokens >= 0]
            if not len(tokens):
                return
            order = np.argsort(tokens, kind="stable")
            places, tokens = places[order], tokens[order]
            cuts = [0, *(np.flatnonzero(tokens[1:] != tokens[:-1]) + 1).tolist(), len(tokens)]
            for token, start, end in zip(tokens[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if token not in index:
                    index[token] = []
                    heapq.heappush(queue, token)
                index[token].append(places[start:end])

        enter(places[:size])
        while queue:
            token = heapq.heappop(queue)
            places = np.sort(np.concatenate(index.pop(token)))
            places = places[np.concatenate([[True], places[1:] != places[:-1]])]
            # Earlier merges may have taken either half of a pair.
            places = places[(symbol[places] >= 0) & (after[places] < size)]
            places = places[self.formed(symbol[places], symbol[after[places]]) == token]
            if not len(places):
                continue
            if token in self.hasty:
                # One merge a word; the others wait for what it may open.
                first = np.concatenate([[True], word[places[1:]] != word[places[:-1]]])
                places, later = places[first], places[~first]
            else:
                # Of pairs that overlap, every second one from the left is free to merge.
                chained = np.concatenate([[False], after[places[:-1]] == places[1:]])
                begins = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
                places, later = places[(np.arange(len(places)) - begins) % 2 == 0], places[:0]
            gone = after[places]
            symbol[places], symbol[gone] = token, -1
            after[places] = after[gone]
            before[after[gone]] = places
            enter(np.concatenate([before[places], places, later]))
        left = symbol[:size] >= 0
        return symbol[:size][left], np.bincount(word[left], minlength=len(words))


class Lists(NamedTuple):
    """Many short lists in a row: list i is ``values[begins[i]:begins[i] + lengths[i]]``."""

    values: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Lists:
        return cls(values, np.cumsum(lengths) - lengths, lengths)

    def joined(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the chosen lists in a row, and the running total of their lengths from 0."""
        lengths = self.lengths[chosen]
        edges = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[np.arange(edges[-1]) + np.repeat(self.begins[chosen] - edges[:-1], lengths)], edges


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before single spaces, where the pattern always begins a word; where pieces begin; and each text's first piece.

    A space is single if neither neighbour can be white space.  Bytes that may
    begin or end a character of white space outside ASCII count as such.
    """
    data, edges = text_bytes(texts)
    padded = np.concatenate([np.zeros(2, dtype=np.uint8), data, np.zeros(1, dtype=np.uint8)])
    two_before, previous, following = padded[:-3], padded[1:-2], padded[3:]
    cut = np.append((data == 0x20) & (previous > 0x20) & (following > 0x20)
                    & ~np.isin(following, (0xC2, 0xE1, 0xE2, 0xE3))
                    & ~((previous >= 0x80) & np.isin(two_before, (0xC2, 0x80, 0x81, 0x9A))), True)
    cut[edges] = True
    offsets = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces, offsets, np.searchsorted(offsets, edges)


class Encoder:
    """Encodes blocks of texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.merges, self.split = Merges(ranks), regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> Callable[[int, int], tuple[np.ndarray, np.ndarray]]:
        """A function that gives the ids of texts ``start`` to ``end - 1`` in a row, and where each text's begin."""
        pieces, offsets, first = _pieces(texts)
        # Blocks of pieces bound the memory also where one text is very long.
        cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1], _BLOCK)))
        blocks = [self._encode(pieces.slice(a, b - a)) for a, b in zip(cuts, [*cuts[1:], len(pieces)])]
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *[values for values, _ in blocks]])
        edges = np.cumsum(np.concatenate([[0], *[lengths for _, lengths in blocks]])).astype(np.int64)

        def ids_of(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
            return ids[edges[first[start]]:edges[first[end]]], edges[first[start:end + 1]] - edges[first[start]]

        return ids_of

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        pieces = pieces.dictionary_encode()
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        # Most pieces are a word of letters, which needs no matching.
        split = [[p] if p.removeprefix(" ").isalpha() else self.split(p) for p in pieces.dictionary.to_pylist()]
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), dtype=np.int32)
        counts, used = np.fromiter(map(len, split), dtype=np.int64, count=len(split)), pieces.indices.to_numpy()
        spelled = [w.encode() for w in number]
        # The merges need the most memory, so the texts go before them.
        del pieces, split, number
        of_word = Lists.of(*self.merges.replay(spelled))
        ids, _ = of_word.joined(words)
        in_piece = np.repeat(np.arange(len(counts)), counts)
        lengths = np.bincount(in_piece, weights=of_word.lengths[words], minlength=len(counts)).astype(np.int64)
        return Lists.of(ids, lengths).joined(used)[0], lengths[used]


class Decoder:
    """Turns token ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.ids, self.tokens = np.array([ranks[t] for t in tokens]), pa.array(tokens, pa.large_binary())

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """The bytes of every list of ids; list i is ``ids[edges[i]:edges[i + 1]]``."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        if (self.ids[at] != ids).any():
            raise KeyError(int(ids[self.ids[at] != ids][0]))
        spelled = self.tokens.take(pa.array(at))
        ends = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[:len(at) + 1] if len(at) else np.zeros(1, dtype=np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                     [None, pa.py_buffer(ends[edges]), spelled.buffers()[2]]).cast(pa.binary())


def encode_texts(df: DataFrame, ranks: Broadcast, text: str = "text", out: str = "token_ids",
                 pattern: str = PATTERN, decoded: str | None = None) -> DataFrame:
    """Replace the column ``text`` by the token ids (``array<int>``) of the whole text; null is empty.

    ``ranks`` is the broadcast vocabulary of :func:`read_ranks`.  Special tokens
    have no meaning: their spelling is encoded like any text.  ``decoded`` names a
    further column for the bytes that the ids stand for.
    """
    kept, new = [c for c in df.columns if c not in (text, out, decoded)], [out, *[decoded] * (decoded is not None)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(ranks.value, pattern), Decoder(ranks.value)
        for batch in slices(batches, len(kept), _BLOCK):
            ids, edges = encoder.encode(batch.column(len(kept)))(0, len(batch))
            columns = [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))]
            if decoded is not None:
                columns.append(decoder.decode(ids, edges))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, *new])

    kinds = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
                      + [f"`{c}` {kind}" for c, kind in zip(new, ("array<int>", "binary"))])
    return df.select(*kept, text).mapInArrow(encode, kinds)


def decode_ids(df: DataFrame, ranks: Broadcast, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null."""
    kept = [c for c in df.columns if c != out]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks.value)
        for batch in batches:
            lists = batch.column(kept.index(ids))
            edges = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            data = decoder.decode(lists.flatten().to_numpy(), edges)
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.if_else(lists.is_valid(), data, None)], [*kept, out])

    kinds = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"`{out}` binary"])
    return df.select(*kept).mapInArrow(decode, kinds)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; report the token count and digests of the ids and of the decoded bytes.

    ``vocabulary`` is a ``.tiktoken`` file, by default the 50k one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or default_vocabulary()
    ranks = spark.sparkContext.broadcast(read_ranks(spark, vocabulary))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, ranks, decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
