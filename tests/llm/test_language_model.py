import math
import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mixcast.llm.language_model import Vocabulary, language_model_scores
from mixcast.llm.text import ended_words, words
from tests.helpers import data_dir


def test_counts_and_base_score_match_a_direct_count(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").withColumn("word", F.lit(1)).repartition(4)
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") % 10 == 0, head_words=1000).collect()}
    rows = pd.read_parquet(f"{data_dir('sf0.01')}/documents.parquet")
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t in zip(rows.doc_id, rows.text)}
    counts = Counter(w for i, ws in tokens.items() if i % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert set(got) == set(tokens)
    for i, ws in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(ws), sum(w in counts for w in ws), n, i % 10 == 0)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_the_last_word_counts_after_little_text(spark):
    """Every capital follows its country in the made-up texts, and the pairs are in random order."""
    rng = random.Random(1)
    pairs = [("peru", "lima"), ("cuba", "havana"), ("egypt", "cairo"), ("japan", "tokyo")]
    rows = [(i, " ".join(" ".join(rng.choice(pairs)) for _ in range(20))) for i in range(50)]
    right = " ".join(f"{a} {b}" for a, b in pairs)
    wrong = " ".join(f"{a} {b}" for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]))
    docs = spark.createDataFrame(rows + [(100, right), (101, wrong)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") >= 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 0.5


def test_rare_words_with_the_same_ending_predict_different_words(spark):
    """Made-up names with one ending, each followed by the same word wherever it stands; fillers are more frequent."""
    rng = random.Random(2)
    fillers = [f"w{i}" for i in range(1200)]
    after = {f"name{i}xy": rng.choice(("sings", "runs", "reads", "paints")) for i in range(40)}
    rows = [(i, " ".join(f"{rng.choice(fillers)} {n} {after[n]}" for n in rng.choices(list(after), k=20))) for i in range(200)]
    rows += [(200 + i, " ".join(fillers)) for i in range(120)]
    right = " ".join(f"{n} {v}" for n, v in after.items())
    wrong = " ".join(f"{n} {v}" for n, v in zip(after, [*after.values()][1:] + [*after.values()][:1]))
    docs = spark.createDataFrame(rows + [(1000, right), (1001, wrong)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") >= 1000).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 5


def test_empty_texts_are_the_end_alone(spark):
    rows = [(i, f"a b c{i % 7}") for i in range(70)]
    docs = spark.createDataFrame(rows + [(100, "a"), (101, None), (102, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model_scores(docs, F.col("doc_id") >= 100).collect()}
    assert got[101].score == got[102].score and got[101].n_tokens == 1
    assert all(r.score < 0 for r in got.values())
    assert 10 ** got[101].score + 10 ** got[100].score < 1


def test_no_rows_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "x y")], "doc_id long, text string")
    assert language_model_scores(docs.limit(0), F.lit(False)).count() == 0
    only = language_model_scores(docs, F.lit(True)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score) == (3, 0, 0, 0.0)


def test_all_texts_are_split_at_once_as_each_one_is():
    texts = [" a  B ", "", "x", None, " \t\n", "a\x1cb\x0bc\xa0D\x00e\x85f \u00c9", "last\r\n"]
    alone = [[*words((t or "").encode()), b""] for t in texts]
    for column in (pa.array(texts), pa.array(["cut off", *texts])[1:]):
        found, begins = ended_words(column)
        assert [found[a:b].to_pylist() for a, b in zip(begins[:-1], begins[1:])] == alone
    assert ended_words(pa.array([], pa.string()))[1].tolist() == [0]


def test_a_repeated_word_is_looked_up_once():
    class Watched(Vocabulary):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    vocabulary = Watched([b"a", b"b"], 2)
    numbers = vocabulary.numbers(pa.array([b"b", b"a", b"rare", b"b"] * 100))
    assert numbers[:2].tolist() == [1, 0] and numbers[2] >= 2 and (numbers.reshape(-1, 4) == numbers[:4]).all()
    assert vocabulary.asked == 3
