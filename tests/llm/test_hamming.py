import pytest
import random

from pyspark.sql import functions as F

from sparkyard.llm.hamming import nearest_codes, sign_code


def brute(codes, queries, k):
    out = {}
    for q, qc in queries:
        near = {}
        for i, c in codes:
            if i != q and i is not None and c is not None:
                d = bin((c ^ qc) & (2 ** 64 - 1)).count("1")
                near[i] = min(d, near.get(i, 99))
        for rank, (d, i) in enumerate(sorted((d, i) for i, d in near.items())[:k], 1):
            key = (q, rank)
            out[key] = min(out.get(key, (99, 0)), (d, i))
    return {(q, r, i, d) for (q, r), (d, i) in out.items()}


def test_matches_brute_force_with_ties_copies_and_clusters(spark):
    rng = random.Random(3)
    signed = lambda x: x - 2 ** 64 if x >= 2 ** 63 else x
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = [(i, signed(rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(9))) % 2 ** 64))
             for i in range(400)]
    codes += [(i, codes[7][1]) for i in range(400, 520)] + [(900, None), (None, 5), codes[3]]
    df = spark.createDataFrame(codes, "id long, code long")
    queries = [c for c in dict.fromkeys(codes) if c[0] is not None and c[0] % 13 == 0 and c[1] is not None]
    got = nearest_codes(df, spark.createDataFrame(queries, "id long, code long"), 5)
    assert {tuple(r) for r in got.collect()} == brute(codes, queries, 5)


def test_a_near_code_whose_bits_differ_in_one_segment_is_found(spark):
    # Made-up codes: 256 give segments of 8 bits. Number 1 differs from the query in 8 bits of one segment,
    # numbers 2 to 4 in 9 bits of all, and the rest in far more.
    codes = [(0, 0), (1, 0xFF)] + [(i, 0x0101010101010103 << i - 2) for i in (2, 3, 4)]
    codes += [(i, 0x7F7F7F7F7F7F0000 ^ i) for i in range(5, 256)]
    df = spark.createDataFrame(codes, "id long, code long")
    got = nearest_codes(df, df.where("id = 0"), 2)
    assert {tuple(r) for r in got.collect()} == brute(codes, codes[:1], 2) == {(0, 1, 1, 8), (0, 2, 2, 9)}


def test_few_codes_and_none(spark):
    df = spark.createDataFrame([(1, 0), (2, 7)], "id long, code long")
    assert [tuple(r) for r in nearest_codes(df, df.where("id = 1"), 5).collect()] == [(1, 1, 2, 3)]
    assert nearest_codes(df.limit(0), df.limit(0)).count() == 0


def test_sign_code(spark):
    df = spark.createDataFrame([([0.5, -1.0, 2.0],), (None,), ([1.0],)], "v array<float>")
    assert [r[0] for r in df.select(sign_code("v", 3)).collect()] == [5, None, None]
    assert df.select(F.lit(1)).count() == 3


@pytest.mark.parametrize("radius", range(6))
def test_values_within_a_radius_are_listed_once(spark, radius):
    # A made-up code in segments of 5 and 3 bits.
    from sparkyard.llm.hamming import _within
    code, segments = 0b101_10110, [(0, 5), (5, 3)]
    got = [(r.segment, r.value) for r in _within(spark.createDataFrame([(code,)], "code long"), "code", segments, radius).collect()]
    want = [(s, v) for s, (at, width) in enumerate(segments) for v in range(1 << width)
            if ((code >> at & ((1 << width) - 1)) ^ v).bit_count() == radius]
    assert sorted(got) == want
