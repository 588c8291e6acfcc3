import random

import pandas as pd
from pyspark.sql import functions as F

from mixcast.llm.graph import connected_components
from mixcast.llm.near_dedup import near_duplicates
from tests.helpers import data_dir

SCHEMA = "doc_id long, text string, digest string, component string"


def brute_force(texts: dict, percent: int) -> dict:
    """Smallest reachable id per id, comparing every pair of documents that share a shingle."""
    sets, holders, root = {}, {}, {i: i for i in texts}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for s in sets[i]:
            holders.setdefault(s, []).append(i)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, own in sets.items():
        common: dict = {}
        for s in own:
            for b in holders[s]:
                common[b] = common.get(b, 0) + 1
        for b, n in common.items():
            if a < b and 100 * n >= percent * (len(own) + len(sets[b]) - n):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def check(spark, texts: dict, percent: int) -> None:
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent=percent).collect()}
    assert got == {i: (n, c, c == i) for i, (n, c) in brute_force(texts, percent).items()}


def test_chains_of_edited_copies_match_brute_force(spark):
    """Copies of copies drift apart, so many groups hold together only through a few links."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "One TWO", 5: "one two three", 6: "É one", 7: "é one"}
    for family in range(8):
        pool = [rng.choices(vocabulary, k=rng.choice([30, 80, 200]))]
        for _ in range(40):
            w = list(rng.choice(pool))
            for _ in range(rng.choice([0, 1, 1, 2])):
                w[rng.randrange(len(w))] = rng.choice(vocabulary)
            pool.append(w)
            texts[1000 - len(texts)] = " ".join(w)
    check(spark, texts, 85)


def test_documents_match_brute_force(spark):
    rows = pd.read_parquet(f"{data_dir('sf0.01')}/documents.parquet")
    check(spark, dict(zip(rows.doc_id.tolist(), rows.text.tolist())), 80)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    rows = [(5, text), (5, text), (None, text), (None, "k l m n o p"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 2, 0), (0, 4, 5), (5, 4, 5), (5, 4, 5), (9, 0, 9)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {1}


def test_pages_on_one_template_match_brute_force(spark):
    """Made-up pages that share most of their text: large blocks with many pairs just above and below the threshold."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(120)]
    texts = {}
    for i in range(400):
        own = [f"o{rng.randrange(6)}x{k}" for k in range(rng.randint(8, 26))]
        at = rng.choice([0, 40, 120])
        texts[i] = " ".join(template[:at] + own + template[at:])
    check(spark, texts, 85)
