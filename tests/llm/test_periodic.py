import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mixcast.llm.periodic import PRIME, block_occurrences, collapsed_repeats, periodic_runs, transform


def brute_force(words: list) -> list:
    """Every maximal stretch of each period that is long enough and has no smaller period."""
    found, n = [], len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            stretch = words[i : j + p]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
            if len(stretch) >= max(6, 4 * p) and not smaller:
                found.append((i, j + p, p))
            i = j
    return sorted(found)


def test_transform_is_a_cyclic_convolution():
    rng = np.random.default_rng(1)
    for n in (1, 2, 8, 64):
        a, b = rng.integers(0, PRIME, (2, 3, n)).astype(np.uint64)
        got = transform(transform(a) * transform(b) % PRIME, inverse=True)
        for row in range(3):
            expected = [sum(int(a[row, j]) * int(b[row, (i - j) % n]) for j in range(n)) % PRIME for i in range(n)]
            assert got[row].tolist() == expected


def test_block_occurrences_match_direct_comparison():
    numbers = np.random.default_rng(2).integers(0, 2, 200)
    starts = np.arange(0, 150, 4)
    got = block_occurrences(numbers, starts, 4, 20)
    assert got.tolist() == [[(numbers[s : s + 4] == numbers[s + d : s + d + 4]).all() for d in range(21)] for s in starts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 9)), max_size=8))
def test_runs_match_brute_force(parts):
    words = [w for part, times in parts for w in part * times]
    assert periodic_runs(np.array(words, np.int64), len(words)) == brute_force(words)


def test_texts_are_collapsed(spark):
    """Made-up texts with repeated passages of many periods, one of them very long."""
    rng = random.Random(7)
    texts = [None, "", " \n", "a a a a a", "x " * 5000, "go " * 6 + "é", "a b\tc  d " * 4]
    for _ in range(60):
        passage = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 5, 9, 40]))]
        texts.append(" ".join(rng.choices("abcdefgh", k=30) + passage * rng.randint(1, 7) + rng.choices("abcdefgh", k=9)))
    passage = [f"w{i}" for i in range(3001)]
    texts.append(" ".join(["start", *passage * 5]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in collapsed_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = brute_force(words) if len(words) < 5000 else [(0, 5000, 1)]
        assert [(r.start, r.start + r.length, r.period) for r in got[i].runs] == runs
        dropped = {k for b, e, p in runs for k in range(b + p, e)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert got[len(texts) - 1].collapsed == " ".join(["start", *passage])
    assert collapsed_repeats(docs.limit(0)).count() == 0
