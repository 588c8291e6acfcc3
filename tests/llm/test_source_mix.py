import random

import pytest
from pyspark.sql import functions as F

from mixcast.llm.source_mix import mixed_sources, source_targets

SCHEMA = "doc_id long, source string, text string, size string, p string"


def shared_out(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by resharing the excess until no source is above its cap."""
    total, full = share * sum(sizes.values()), set()
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        spare = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else spare * free[s] / sum(free.values()) for s in sizes}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 10, 100, 100, 5000]) + 1 for i in range(rng.choice([1, 4, 12]))}
        weights = {s: rng.choice([1, 2, 5]) for s in sizes}
        got = source_targets(
            spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
            spark.createDataFrame(list(weights.items()), "source string, weight long"),
        ).collect()
        assert {r.source: pytest.approx(r.target) for r in got} == shared_out(sizes, weights, 1.5, 2)


def documents(spark):
    """Made-up texts: a hot source, small ones, long texts, repeated rows, and rows without text, id or source."""
    rng = random.Random(4)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "w " * rng.choice([1, 5, 30, 400, 5000]), "x", None) for i in range(900)]
    rows += [(5000, "s1", "a b c", None, None)] * 40 + [(None, None, "a\tb c\n", None, None)] * 3
    rows += [(6000, "s2", None, None, None), (6001, "s2", " \n", None, None), (6002, "empty", "", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_sources_meet_their_targets_in_whole_copies(spark):
    docs = documents(spark)
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "hot", 1).otherwise(3))
    got = mixed_sources(docs, weights, group_documents=60).collect()
    assert len(got) == docs.count()
    sources = {}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        own = sources.setdefault(r.source, [0, 0, r.target, r.source_size])
        own[0] += r.size
        own[1] += r.taken
    for size, taken, target, source_size in sources.values():
        assert size == source_size
        # One document at most is rounded without a partner, one of the smallest.
        assert abs(taken - target) <= 30
    assert sources[None][0] == 6 and sources[None][3] == 6
    again = mixed_sources(docs.repartition(3), weights, group_documents=60)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_every_document_is_taken_as_often_as_its_neighbours(spark):
    """Over many ids, documents of each size get half a copy more on average: large ones are not favoured."""
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), (F.col("id") % 3 + 1).cast("int")).alias("text"))
    weights = spark.createDataFrame([("a", 1)], "source string, weight long")
    means = mixed_sources(docs, weights, group_documents=30).groupBy("size").agg(F.avg("copies").alias("mean")).collect()
    assert [r.mean for r in means] == pytest.approx([1.5] * 3, abs=0.04)


def test_no_rows_and_no_weights(spark):
    docs = spark.createDataFrame([(1, "a", "x y", None, None)], SCHEMA)
    weights = spark.createDataFrame([("b", 1)], "source string, weight long")
    assert mixed_sources(docs.limit(0), weights).count() == 0
    only = mixed_sources(docs, weights).first()
    assert (only.size, only.target, only.taken) == (2, 0.0, 0)
