import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkyard.llm import words as W


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB é\n\t\x1c z", max_size=30)), max_size=8), st.integers(0, 3))
def test_words_are_those_of_the_pattern(texts, skip):
    got = W.split_words(pa.array(texts, pa.string())[skip:])
    for t, text in enumerate(texts[skip:]):
        span = range(got.first[t], got.first[t + 1])
        found = [got.data[got.starts[i]:got.ends[i]].tobytes().decode() for i in span]
        assert found == re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_hashes_depend_on_the_word_alone():
    long = "x" * (W._PIECE + 5)
    texts = pa.array(["ab ba ab", f"{long} ab {long}", "AB" + " c" * W._PIECE + " ab"])
    h = W.hash_words(W.split_words(texts, lower=True))
    assert h[0] == h[2] == h[4] == h[6] == h[-1] != h[1] and h[3] == h[5]
    many = W.hash_words(W.split_words(pa.array([" ".join(map(str, range(200_000)))])))
    assert len(np.unique(many)) == 200_000


def test_slices_are_small_enough_for_a_worker():
    texts = pa.array(["word " * 60_000] * 20)
    parts = list(W.slices([pa.RecordBatch.from_arrays([texts], ["text"])], 0))
    assert pa.concat_arrays([p.column(0) for p in parts]) == texts and max(p.nbytes for p in parts) < 2_500_000
