import hashlib
import re
from collections import defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkyard.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns, inserts):
    """Every way to keep, rename, delete and insert; turns are (role initial, must go, truncated)."""
    if inserts:
        for role in "ua":
            for cost, audit, roles in all_edits(turns, inserts - 1):
                yield cost + 2, "I" + audit, role + roles
    if not turns:
        yield 0, "", ""
        return
    (initial, must_go, truncated), *rest = turns
    for cost, audit, roles in all_edits(rest, inserts):
        yield cost + 3, "D" + audit, roles
        if not must_go:
            yield cost + truncated, "K" + audit, initial + roles
            for role in "ua":
                yield cost + 2 + truncated, "R" + audit, role + roles


def test_edits_are_the_cheapest_and_their_audit_the_least():
    kinds = [(r, g, t) for r in "suax" for g, t in ((0, 0), (1, 0), (0, 1))]
    for n in range(4):
        for turns in product(kinds, repeat=n):
            code = bytes("suax".index(r) | 4 * g | 8 * t for r, g, t in turns)
            expected = min((c, a) for c, a, roles in all_edits(turns, 2) if SOUND.fullmatch(roles))
            assert C.cheapest_edits(code) == expected, turns


def by_rows(turns):
    """Cheapest edits of any number of turns, row by row, carrying whole audits."""
    best = {"": (0, ""), "s": None, "u": None, "a": None}

    def better(states):
        while True:
            new = dict(states)
            for role, befores in (("u", ("", "s", "a")), ("a", ("u",))):
                for b in befores:
                    if states[b] is not None:
                        option = (states[b][0] + 2, states[b][1] + "I")
                        new[role] = min(filter(None, (new[role], option)))
            if new == states:
                return new
            states = new

    for initial, must_go, truncated in turns:
        best, new = better(best), defaultdict(list)
        for last, (cost, audit) in ((k, v) for k, v in best.items() if v):
            new[last].append((cost + 3, audit + "D"))
            if not must_go:
                following = "a" if last == "u" else "u"
                new[following].append((cost + 2 + truncated, audit + "R"))
                if initial == following or initial == "s" and last == "":
                    new[initial].append((cost + truncated, audit + "K"))
        best = {k: min(new[k]) if new[k] else None for k in ("", "s", "u", "a")}
    best = better(best)
    return min(filter(None, (best[""], best["a"])))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.booleans(), st.booleans()), max_size=40))
def test_longer_conversations(turns):
    turns = [(r, int(g), int(t and not g)) for r, g, t in turns]
    assert C.cheapest_edits(bytes("suax".index(r) | 4 * g | 8 * t for r, g, t in turns)) == by_rows(turns)


def expected_report(rows):
    """The report of one conversation, given (turn, role, text) in order."""
    rows = [(t, *(" " if v is None else v for v in (r, x))) for t, r, x in rows]
    seen, turns, counts = set(), [], defaultdict(int)
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = by_rows(turns)
    repaired, left, last = [], iter(rows), ""
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, "", "")
        if letter in "IR":
            role = "assistant" if last == "u" else "user"
        if letter != "D":
            repaired.append(f"{role}:{text}")
            last = role[:1]
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest), repaired


# Made-up chat turns with every kind of fault.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (1, "user", "Hi!"), (4, "assistant", "No end"), (5, "user", "\t \n")],
    3: [(None, None, "Who?"), (2, "assistant", None), (2, "bot", "Beep.")],
    4: [(7, "user", "")],
    5: [(n, ("user", "assistant")[n % 2], f"{'long ' * 30_000}{n}.") for n in range(40)],
    None: [(0, "assistant", "ünd?"), (1, "assistant", "ja \x0b.\x0b")],
    6: [(None, "user", "a.")] * 3,
}


def test_reports_and_repaired_turns(spark):
    rows = [(c, t, r, x, "k", 1) for c, chat in CHATS.items() for t, r, x in chat][::-1]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, content string, cost int")
    got = {r[0]: tuple(r)[1:] for r in C.repair_digests(df).collect()}
    expected = {c: expected_report(chat) for c, chat in CHATS.items()}
    assert got == {c: report for c, (report, _) in expected.items()}
    turns = defaultdict(list)
    for r in C.repaired_turns(df).orderBy("conv_id", "position").collect():
        assert r["position"] == len(turns[r["conv_id"]]) and (r["turn"] is None or r["edit"] in "KR")
        turns[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert turns == {c: lines for c, (_, lines) in expected.items() if lines}


def test_stored_conversations_in_small_batches(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/conversations.parquet")
    chats = defaultdict(list)
    for r in df.orderBy("conv_id", "turn").collect():
        # Rename and repeat some turns of the stored chats, to have something to repair.
        chats[r["conv_id"]] += [(r["turn"], "user" if r["turn"] % 5 == 1 else r["role"], r["text"])] * (1 + (r["turn"] % 4 == 2))
    rows = spark.createDataFrame([(c, *row) for c, chat in chats.items() for row in chat], "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r[0]: tuple(r)[1:] for r in C.repair_digests(rows).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {c: expected_report(chat)[0] for c, chat in chats.items()}


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert C.repair_digests(df).count() == 0 and C.repaired_turns(df).count() == 0


def test_very_long_conversation():
    turns = b"\x00" + b"\x01\x02" * 100_000 + b"\x01"
    cost, audit = C.cheapest_edits(turns)
    assert cost == 2 and audit == "K" * 200_002 + "I"
