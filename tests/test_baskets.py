import math
from itertools import combinations

import pytest

from sparkyard.plans import baskets as P
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_and_pairs_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(P.basket_scan(spark, data_dir), duck(data_dir), P.BASKET_SCAN_SQL)
    assert_same(P.item_pair_counts(spark, data_dir), duck(data_dir), P.ITEM_PAIR_COUNTS_SQL)


def _brute_force(baskets, support):
    n = len(baskets)
    need = math.ceil(support * n)
    sets = [set(b) for b in baskets]
    freq = {}
    level = {frozenset([i]) for b in sets for i in b}
    while level:
        counted = {s: sum(1 for b in sets if s <= b) for s in level}
        kept = {s: c for s, c in counted.items() if c >= need}
        freq.update(kept)
        items = sorted({i for s in kept for i in s})
        level = {s | {i} for s in kept for i in items if i not in s}
    return freq, n


def test_itemsets_rules_and_completion_against_brute_force(spark, sf001):
    parsed = P.baskets(spark, sf001).collect()
    freq, n = _brute_force([r["items"] for r in parsed], 0.05)
    got = {frozenset(r["items"]): r["freq"] for r in P.basket_patterns(spark, sf001).collect()}
    assert got == freq

    rules = {(tuple(r.antecedent), r.consequent): r.confidence
             for r in P.basket_rules(spark, sf001).collect()}
    want = {}
    for s, c in freq.items():
        if len(s) >= 2:
            for item in s:
                a = s - {item}
                conf = c / freq[a]
                if conf >= 0.6:
                    want[(tuple(sorted(a)), item)] = conf
    assert rules.keys() == want.keys()

    comp = {(r.basket_id, r.item): r.confidence for r in P.complete_baskets(spark, sf001).collect()}
    expect = {}
    for r in parsed:
        b = frozenset(r["items"])
        if not b or b not in freq:
            continue
        for s, c in freq.items():
            if b < s:
                for item in s - b:
                    conf = c / freq[b]
                    key = (r["basket_id"], item)
                    expect[key] = max(expect.get(key, 0), conf)
    expect = {k: v for k, v in expect.items() if v >= 0.1}
    assert comp.keys() == expect.keys()
    assert all(abs(comp[k] - expect[k]) < 1e-9 for k in comp)


def test_parse_rules(spark):
    # Made-up basket lines covering the parsing rules.
    lines = spark.createDataFrame([
        (1, '"id","items"'), (2, '"7","{tea, milk,tea,Milk, ,}"'), (3, '"8","{}"'),
        (4, '"9","no braces"'), (5, '"10",""'), (6, '"11","{a,{b},c}"'),
    ], "line_id long, line string")
    got = {r.basket_id: r["items"] for r in P.parse_baskets(lines).collect()}
    assert got == {7: ["tea", "milk", "Milk"], 8: [], 11: ["a", "{b}", "c"]}
