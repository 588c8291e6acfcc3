import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from mixcast.llm.pii import KINDS, LABELS, SHAPES, WORD_CELLS, Field, all_spans, fit_field, mentions, pattern_spans, personal_data
from mixcast.llm.quality import fit_quality, quality_scores
from tests.helpers import data_dir

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_fast_patterns_equal_the_plain_ones():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b.", "@", ".", "-", "1", "25", "6", " ", "é", "+"], k=rng.randrange(25)))
        found = [(s, e, KINDS[k]) for s, k, e in pattern_spans(text)]
        assert [x[:2] for x in found if x[2] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert [x[:2] for x in found if x[2] == "ip"] == [m.span() for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


def test_similar_mentions_share_the_label_of_a_confirmed_one(spark):
    """The numbers are made up for the test; the first passes the card checksum, the second has a wrong last digit."""
    card, wrong = "4111111111111111", "4111111111111112"
    rows = [(i, f"pay {card} or {card}") for i in range(50)] + [(90, None), (91, ""), (92, f"{card} then {wrong}"), (93, f"only {wrong}"), (None, "1" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    field = fit_field(docs)
    got = {r.doc_id: r for r in personal_data(docs, field).collect()}
    assert [(s.kind, s.start, s.end, s.base) for s in got[92].spans] == [("card", 0, 16, True), ("card", 22, 38, False)]
    assert got[92].masked == "[CARD] then [CARD]" and got[93].masked == "only [CARD]"
    assert [(s.kind, s.start, s.end, s.base) for s in got[93].spans] == [("card", 5, 21, False)]
    assert got[90].masked is None and got[91].spans == [] and got[None].spans == []
    assert all_spans("call +1 (017) 555-7713 now", field)[0] == [(5, 3, 22)]


def test_a_confirmed_label_reaches_distant_repeats():
    """The card numbers are made up; only the first one passes the checksum."""
    text = "4111111111111111" + " then 4111111111111112" * 20
    none = np.zeros((WORD_CELLS, len(LABELS)))
    field = Field(np.zeros((SHAPES, len(LABELS))), 6.0, none[: len(LABELS)], none, none)
    chance = field.marginals(mentions(text, pattern_spans(text)))
    assert chance[-1].argmax() == KINDS.index("card") and chance[-1].max() > 0.5


def test_a_phone_number_beside_an_address_is_no_address(spark):
    """The numbers are made up; the address has as many digits as the phone number."""
    rows = [(i, f"host 10.20.{100 + i}.150 is up") for i in range(60)]
    field = fit_field(spark.createDataFrame(rows, "doc_id long, text string"))
    base, added = all_spans("call (826) 555-4081 from 10.20.130.150", field)
    assert [KINDS[k] for _, k, _ in base] == ["ip"] and all(KINDS[k] != "ip" for _, k, _ in added)


def test_words_and_neighbours_weigh_on_a_label():
    """The number is made up; without its surroundings it could be anything."""
    text = "card 4111111111111112"
    found, none = mentions(text, []), np.zeros((WORD_CELLS, len(LABELS)))
    before = none.copy()
    before[found.around[0, 0], 2] = 3.0
    shapes = np.zeros((SHAPES, len(LABELS)))
    assert Field(shapes, 0.0, none[: len(LABELS)], before, none).marginals(found)[0].argmax() == 2
    follow = none[: len(LABELS)].copy()
    follow[0, 3] = 3.0
    pair = "a@b.org 4111111111111112"
    assert Field(shapes, 0.0, follow, none, none).marginals(mentions(pair, pattern_spans(pair)))[1].argmax() == 3


def test_quality_of_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels, F.col("doc_id") % 5 != 0)
    scores = quality_scores(docs, model).where("doc_id % 5 = 0").toPandas().merge(labels.toPandas(), on="doc_id")
    assert (scores.score >= 0.3)[scores.quality == 1].mean() > 0.98
    assert (scores.score < 0.3)[scores.quality == 0].mean() > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", 0), (None, "word " * 50_000, 5)], "doc_id long, text string, n_chars long").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels, F.lit(True))
    assert all(0 <= r.score <= 1 for r in quality_scores(docs, model).collect())
    assert quality_scores(docs.limit(0), model).count() == 0


def test_pipeline_stages_take_effect(spark, tmp_path):
    tables = data_dir("odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(*corpus_pipeline.COLUMNS)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tables)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == before.dtypes
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5] > 0.6 * sizes[0]
    assert isinstance(docs.toPandas(), pd.DataFrame)
