import random
from hashlib import sha256

from mixcast.llm import prefix_trie
from mixcast.llm.prefix_trie import conversation_trie
from mixcast.llm.text import list_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def brute_force(rows: list, alone: list) -> tuple[dict, dict]:
    """Nodes by (smallest conversation, depth), and where every conversation ends."""
    turns: dict = {c: [] for c in alone}
    for c, t, role, text, *_ in rows:
        if c is not None:
            turns.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members: dict = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children: dict = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    totals: dict = {}
    for p in sorted(members, key=len, reverse=True):
        words = len(p[-1][1].encode().split()) if p else 0
        leaves = sum(totals[c][0] for c in children[p]) or 1
        totals[p] = (leaves, (len(members[p]) - 1) * words + sum(totals[c][1] for c in children[p]))
    nodes = {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), *totals[p]) for p, m in members.items()
    }
    return nodes, {c: (min(members[p]), len(p)) for c, p in paths.items()}


def check(spark, rows: list, alone: list) -> None:
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(c,) for c in alone], "conv_id long"))
    expected = brute_force(rows, alone)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()} == expected[0]
    assert sorted((m, (r.conv_id, r.depth)) for r in ends.collect() for m in r.members) == sorted(expected[1].items())


def test_branching_conversations_match_brute_force(spark, monkeypatch):
    """Made-up chats that branch off each other, with chains, copies, missing values and repeated turn numbers."""
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 7)
    rng = random.Random(6)
    paths = [[]]
    for _ in range(150):
        path = list(rng.choice(paths))
        path = path[: rng.randint(0, len(path))] + [(rng.choice(["user", None]), rng.choice(["a b", "c", "", None, "a\tb é"])) for _ in range(rng.choice([0, 1, 2, 3, 30]))]
        paths.append(path)
    rows = [(c * 3 - 50, t or None, *turn, None, None) for c, path in enumerate(paths) for t, turn in enumerate(path)]
    rows += [(7, 5, "user", "x", None, None)] * 3 + [(None, 1, "user", "lost", None, None)]
    check(spark, rows, [c * 3 - 50 for c in range(len(paths))])


def test_no_rows(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


def test_digests_of_lists_in_several_rows(spark):
    rows = [(1, 0, [1, 2]), (1, 0, [30]), (1, 0, [4, 20]), (1, 1, [7]), (2, 0, [])]
    got = list_digests(spark.createDataFrame(rows, "a long, b long, ids array<long>"), ["a", "b"], "ids").collect()
    assert {(r.a, r.b): r.sha256 for r in got} == {(1, 0): sha256(b"1,2,4,20,30").hexdigest(), (1, 1): sha256(b"7").hexdigest()}
