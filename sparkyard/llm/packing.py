"""Packing tokenised documents into training sequences of a fixed length, in their order.

The documents of a partition form one row of tokens, and sequences are windows on
it.  Where to cut is chosen by dynamic programming over the ends of documents and
sentences: a plan's cost is the padding it needs plus a penalty for every cut inside
a document.  The best window before a place is at the front of a queue whose costs
only rise, so every place is looked at once.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table
from sparkyard.llm.tokens import Lists
from sparkyard.llm.words import SPACE, slices, text_bytes

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

# Costs in tokens of padding: a cut after a sentence, a cut elsewhere in a document, and another sequence.
SENTENCE_CUT, ANY_CUT, ANOTHER_SEQUENCE = 4, 32, 8
# Stretches of more tokens than this without the end of a sentence may be cut, at every 8th token.
_LONG_SENTENCE, _STEP = 256, 8
# Tokens over which cuts are planned together.
_PLANNED = 1 << 19
# Encoded words that a worker remembers, about.
_REMEMBERED = 2_000_000

# The end of a sentence, which quotes and brackets may follow.
_CLOSES = "[.!?…。！？][\"')\\]}”’»]*$"
_ALPHANUMERIC = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])


def default_tokenizer() -> str:
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file: local (``file://``) or where Spark reads."""
    if path.startswith("file://"):
        # The file may lie on the driver's machine alone.
        with open(path.removeprefix("file://"), encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()["value"]


class Tokens(NamedTuple):
    """Token ids of texts in a row; text t has ``ids[first[t]:first[t + 1]]``; sentences end before ``sentences``."""

    ids: np.ndarray
    first: np.ndarray
    sentences: np.ndarray


def _pieces(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut UTF-8 texts into words without white space, and these before ASCII punctuation after a letter or digit.

    Tells for every byte whether a piece begins there, whether that piece follows
    another in the same word, and whether the byte is other than white space.
    """
    inside = ~SPACE[data]
    previous, before_that = np.append(0, data)[:len(data)], np.append([0, 0], data)[:len(data)]
    ordinary = _ALPHANUMERIC[previous] | (before_that == 0xC3) & (previous >= 0x80) & (previous != 0x97) & (previous != 0xB7)
    follows = inside & (data < 0x80) & ~_ALPHANUMERIC[data] & ordinary
    begins = inside & ~np.append(False, inside)[:len(data)] | follows
    at = edges[edges < len(data)]
    begins[at], follows[at] = inside[at], False
    return begins, follows, inside


def _lower_case(data: np.ndarray) -> np.ndarray:
    """Turn A-Z to a-z, but before a character that may combine with the letter."""
    return data + (((data >= 65) & (data <= 90) & (np.append(data, 0)[1:] < 0xCC)) * 32).astype(np.uint8)


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that lower case, drop white space and part words from punctuation.

    The spelling of a special token in a text is encoded like any text.
    """

    def __init__(self, settings: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        # Number 0 is the end of a document, word i has number i + 1.
        self.ids, self.closes = Lists.of(np.array([END_OF_DOCUMENT], dtype=np.int32), np.ones(1, dtype=np.int64)), np.zeros(1, dtype=bool)

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """The numbers of distinct words; those not seen before are encoded."""
        if len(self.words) > _REMEMBERED:
            self._forget()
        at = pc.index_in(distinct, value_set=self.words)
        new = distinct.filter(at.is_null())
        ids, words = [], new.to_pylist()
        for start in range(0, len(words), 10_000):
            ids += [e.ids for e in self.tokenizer.encode_batch_fast(words[start:start + 10_000], add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.ids = Lists.of(np.concatenate([self.ids.values, np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=lengths.sum())]),
                            np.concatenate([self.ids.lengths, lengths]))
        self.closes = np.concatenate([self.closes, pc.match_substring_regex(new, _CLOSES).to_numpy(zero_copy_only=False)])
        numbers = pc.fill_null(at, 0).to_numpy().astype(np.int64) + 1
        numbers[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + 1 + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        return numbers

    def encode(self, texts: pa.Array) -> Tokens:
        """Ids of every text and the end of the document after each; null texts are empty."""
        data, edges = text_bytes(texts)
        begins, follows, inside = _pieces(data, edges)
        starts = np.flatnonzero(begins)
        offsets = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
        found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(
            _lower_case(data)[inside])]).dictionary_encode()
        numbers = self._numbers(found.dictionary)

        # A sentence ends with a word that closes it, or with its line.
        pieces, lines = numbers[found.indices.to_numpy()], np.cumsum(data == 0x0A)[starts]
        closes = self.closes[pieces] & np.append(~follows[starts[1:]], True)[:len(starts)] | np.append(lines[1:] > lines[:-1], False)[:len(starts)]
        first = np.searchsorted(starts, edges)
        used, closes = np.insert(pieces, first[1:], 0), np.insert(closes, first[1:], False)
        ids, ends = self.ids.joined(used)
        return Tokens(ids, ends[first + np.arange(len(first))], ends[1:][closes])


@lru_cache(maxsize=1)
def _tokenizer(settings: str) -> WordTokenizer:
    """One for all tasks of a worker, as they share most words."""
    return WordTokenizer(settings)


def plan_cuts(places: np.ndarray, penalties: np.ndarray, length: int = SEQUENCE_LENGTH, last: bool = True) -> list[int]:
    """The cheapest places to cut a row of tokens into windows of at most ``length``.

    ``places`` rise from 0 to the end of the row, no two neighbours further apart
    than ``length``; cutting at one costs its penalty.  A window is padded to
    ``length`` unless its own length is a power of two.  Returns the places where
    windows end; unless these are the ``last`` tokens, the plan may end before them.
    """
    # Windows that need no padding: pairs of places a power of two apart.
    begins, ends = [], []
    for size in (1 << bit for bit in range((length - 1).bit_length())):
        at = np.searchsorted(places, places - size)
        hit = np.flatnonzero((places >= size) & (places[at] == places - size))
        begins.append(at[hit])
        ends.append(hit)
    begin, end = np.concatenate(begins), np.concatenate(ends)
    order = np.argsort(end, kind="stable")
    exact, edges = begin[order].tolist(), np.searchsorted(end[order], np.arange(len(places) + 1)).tolist()

    place, extra = places.tolist(), (penalties + ANOTHER_SEQUENCE).tolist()
    cost, before = [0] * len(place), [0] * len(place)
    # Beginnings of windows within reach; a later one stands before an earlier one that costs as much.
    queue = deque([(0, 0, 0)])
    for i in range(1, len(place)):
        here = place[i]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, chosen = queue[0]
        least += length - here
        for j in exact[edges[i]:edges[i + 1]]:
            if cost[j] < least:
                least, chosen = cost[j], j
        cost[i], before[i] = least + extra[i], chosen
        value = cost[i] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    at = len(place) - 1
    if not last:
        # The tokens after the cheapest of the last places begin the next plan.
        tail = int(np.searchsorted(places, places[-1] - length))
        at = min(range(max(tail, 1), len(place)), key=cost.__getitem__)
    cuts = []
    while at:
        cuts.append(place[at])
        at = before[at]
    return cuts[::-1]


def _places(total: int, documents: np.ndarray, sentences: np.ndarray, length: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where a row of ``total`` tokens may be cut, and the penalty of each place."""
    penalty = np.full(total + 1, -1, dtype=np.int16)
    # The last tokens may be cut anywhere, as lengths that are powers of two need no padding.
    penalty[max(0, total - length) if last else total:] = ANY_CUT
    penalty[sentences] = SENTENCE_CUT
    penalty[documents] = penalty[0] = 0
    known, step = np.flatnonzero(penalty >= 0), min(_STEP, length)
    for gap in np.flatnonzero(np.diff(known) > min(_LONG_SENTENCE, length)).tolist():
        penalty[known[gap] + step:known[gap + 1]:step] = ANY_CUT
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places].astype(np.int64)


class _Row(NamedTuple):
    """Tokens that aren't packed yet, and the documents (or what is left of them) that they belong to."""

    ids: np.ndarray
    sentences: np.ndarray
    names: pa.Array
    begins: np.ndarray
    packed: np.ndarray
    totals: np.ndarray


def _pack(row: _Row, number: int, length: int, last: bool) -> tuple[pa.RecordBatch, _Row, int]:
    """The pieces of as many sequences as can be planned, what is left, and the next sequence's number."""
    ends = np.append(row.begins[1:], len(row.ids))
    cuts = np.array(plan_cuts(*_places(len(row.ids), ends, row.sentences, length, last), length, last), dtype=np.int64)
    done = int(cuts[-1])
    # Every document and every sequence begins a piece.
    begins = np.unique(np.concatenate([row.begins[row.begins < done], [0], cuts[:-1]]))
    lengths = np.diff(np.append(begins, done))
    document = np.searchsorted(row.begins, begins, side="right") - 1
    sequence = np.searchsorted(cuts, begins, side="right")
    data = row.ids[:done].astype("<u4").tobytes()
    pieces = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer((np.append(begins, done) * 4).astype(np.int32)), pa.py_buffer(data)])
    out = pa.RecordBatch.from_arrays(
        [row.names.take(pa.array(document)), pa.array(row.packed[document] + begins - row.begins[document]), pa.array(lengths), pieces,
         pa.array(row.totals[document]), pa.array(number + sequence), pa.array(begins - np.append(0, cuts)[sequence])],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    left = int(np.searchsorted(ends, done, side="right"))
    begin = np.maximum(row.begins[left:], done)
    rest = _Row(row.ids[done:], row.sentences[row.sentences > done] - done, row.names[left:], begin - done,
                row.packed[left:] + begin - row.begins[left:], row.totals[left:])
    return out, rest, number + len(cuts)


def pack_documents(docs: DataFrame, tokenizer: Broadcast, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack whole texts into sequences: a row for every piece of a document that lies in one sequence.

    ``tokenizer`` is the broadcast result of :func:`read_tokenizer`.  Every document
    is followed by the id ``END_OF_DOCUMENT``.  A piece has its document's id, the
    number of the document's ids before it (``start``), its ``length``, its ``ids``
    (little-endian unsigned 32-bit numbers), the number of ids of its document, its
    sequence and its ``offset`` there.  Pieces follow each other in a sequence
    without gaps, and every id lies in one piece.

    Documents stay in the order in which they are stored, and each partition is
    packed by itself.  A null or empty text is the end of a document alone.  Every
    row is a document, also if ids repeat or are null.  Texts may have any length
    that fits a task's memory.  Other columns have no effect.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = _tokenizer(tokenizer.value), TaskContext.get().partitionId() << 33
        held, size = [], 0

        def joined(parts: Iterable[_Row]) -> _Row:
            parts = list(parts)
            shifts = np.cumsum([0, *[len(p.ids) for p in parts]])
            return _Row(np.concatenate([p.ids for p in parts]), np.concatenate([p.sentences + s for p, s in zip(parts, shifts)]),
                        pa.concat_arrays([p.names for p in parts]), np.concatenate([p.begins + s for p, s in zip(parts, shifts)]),
                        np.concatenate([p.packed for p in parts]), np.concatenate([p.totals for p in parts]))

        for batch in slices(batches, 1, 6_000_000):
            ids, first, sentences = words.encode(batch.column(1))
            held.append(_Row(ids, sentences, batch.column(0), first[:-1], np.zeros(len(batch), dtype=np.int64), np.diff(first)))
            size += len(ids)
            if size >= _PLANNED:
                out, rest, number = _pack(joined(held), number, length, last=False)
                yield out
                held, size = [rest] * (len(rest.ids) > 0), len(rest.ids)
        if size:
            yield _pack(joined(held), number, length, last=True)[0]

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every stored document; report its pieces with a checksum of their ids.

    ``tokenizer`` is a JSON file of the tokenizers library, by default the word BPE
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    settings = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer or default_tokenizer()))
    return pack_documents(table(spark, data_dir, "documents"), settings).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
