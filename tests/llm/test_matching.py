import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from mixcast.llm.decontaminate import Passages, benchmark_passages, edits_inside
from mixcast.llm.nearest import nearest_neighbours


def test_recall_at_the_most_edits_allowed():
    rng = random.Random(1)
    vocabulary = [b"w%d" % i for i in range(3000)]
    items = [(i, b" ".join(rng.choices(vocabulary, k=rng.choice([6, 15, 25, 40, 60])))) for i in range(40)]
    passages = Passages(items)
    texts, wanted = [], []
    for item, text in items:
        for _ in range(4):
            w = text.split()
            for _ in range(len(w) // 5):
                at = rng.randrange(len(w))
                change = rng.choice(["replace", "replace", "drop", "add"])
                w[at : at + (change != "add")] = [] if change == "drop" else [rng.choice(vocabulary)]
            texts.append(b" ".join(rng.choices(vocabulary, k=30) + w + rng.choices(vocabulary, k=30)))
            wanted.append((len(texts) - 1, item))
    found = {(i, item) for i, item, _, _ in passages.found_in(texts)}
    assert found <= set(wanted) and len(found) >= 0.98 * len(wanted)


def test_edits_match_the_textbook_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([bytes([c]) for c in rng.choices(b"abc", k=rng.randint(1, 12))] for _ in "ab")
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert edits_inside(a, b) == min(row)


def test_leaks_of_odd_rows(spark):
    item = "One two three, four five six seven."
    docs = spark.createDataFrame([(1, f"x y {item.upper()} z"), (1, item), (2, None), (3, ""), (None, item), (4, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "one two"), (11, "")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.edits) for r in benchmark_passages(docs, items).collect())
    # The item of two words matches as it stands.
    assert got == [(0, 7, 0), (0, 8, 0), (0, 10, 0), (1, 7, 0), (1, 8, 0), (1, 10, 0), (4, 10, 0)]
    assert benchmark_passages(docs, items.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = {i: v.tolist() for i, v in enumerate(rng.normal(size=(600, 8)).round(2))}
    rows |= {i: rows[3] for i in range(600, 640)}
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0]), (None, rows[3])]
    vectors = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    got = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    ids, x = np.array(list(rows)), np.array(list(rows.values()))
    for query in range(0, 640, 50):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if i != query][:10]
        mine = [r for r in got if r.query_id == query]
        assert [r.vec_id for r in mine] == order and [r["rank"] for r in mine] == list(range(1, 11))
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_recall_of_the_index_on_many_vectors(spark):
    """Clustered vectors, so many that a query visits only part of the cells."""
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(200, 16))[rng.integers(200, size=24_000)] + 0.5 * rng.normal(size=(24_000, 16))).round(4)
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    got = nearest_neighbours(vectors, F.col("vec_id") % 400 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    found = 0
    for query in range(0, len(x), 400):
        distance = ((x - x[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        found += len(got[query] & set(np.argsort(distance)[:10].tolist()))
    assert len(got) == 60 and found >= 0.9 * 600
