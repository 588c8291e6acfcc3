"""Model tests: fit properties, planted signal, persistence, and the model-backed queries."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from mixcast.operators import features as fx
from mixcast.operators import models as mx
from mixcast.operators import panel as px
from mixcast.plans import models, panel
from mixcast.plans.sql_text import features_cte, pairs_cte
from mixcast.session import run_dir
from mixcast.sources.tables import read_table
from mixcast.spec import BoostParams
from tests.helpers import assert_same_rows, data_dir, run_sql, spark_rows

G = ("fb", "bb", "os")


def _pairs(spark, name):
    return px.next_period_pairs(fx.season_features(read_table(spark, data_dir(name), "pitches")))


def _sums_to_one(df, prefix="predicted"):
    for r in df.select(sum(F.col(f"{prefix}_{g}") for g in G).alias("s")).collect():
        assert abs(r["s"] - 1.0) < 1e-9


def test_softmax_probabilities_score_and_aliasing(spark):
    train = _pairs(spark, "sf0.01").filter(F.col("split") == "train")
    model = mx.fit_softmax(train)
    _sums_to_one(mx.softmax_predictions(model, train))
    summary = mx.softmax_summary(model, train).collect()
    assert len(summary) == 2 * 36
    aliased = {r["term"] for r in summary if r["aliased"]}
    assert "pitch_type_os" in aliased and all(r["std_error"] is None for r in summary if r["aliased"])
    # The score (gradient of the log-likelihood) is 0 at the optimum, also with fewer pairs than predictors.
    for r in summary:
        assert abs(r["score"]) < 1e-5, r
    assert summary[0]["log_likelihood"] < 0 and 0 < summary[0]["iterations"] < 50


def test_softmax_finds_the_optimum_of_an_iterative_fit(spark):
    train = _pairs(spark, "sf0.1").filter(F.col("split") == "train")
    model = mx.fit_softmax(train)
    mine = {r["batter_id"]: r for r in mx.softmax_predictions(model, train).collect()}
    shares = F.array(*[F.struct(F.lit(float(i)).alias("label"), F.col(f"response_{g}").alias("weight")) for i, g in enumerate(G)])
    expanded = PipelineModel(stages=model.stages[:-1]).transform(train).select("features", F.inline(shares)).filter("weight > 0")
    other = LogisticRegression(weightCol="weight", family="multinomial", maxIter=1000, tol=1e-13).fit(expanded)
    for r in mx.softmax_predictions(PipelineModel(stages=[*model.stages[:-1], other]), train).collect():
        for g in G:
            assert mine[r["batter_id"]][f"predicted_{g}"] == pytest.approx(r[f"predicted_{g}"], abs=1e-4)
    path = run_dir(spark, "softmax-test")
    mx.save_model(model, path)
    again = mx.load_model(path)
    assert_same_rows(spark_rows(mx.softmax_predictions(model, train)), spark_rows(mx.softmax_predictions(again, train)), rel=0, abs_tol=0)
    steps = mx.softmax_summary(again, train).first()["iterations"]
    assert steps == mx.softmax_summary(model, train).first()["iterations"] < 20


def test_softmax_without_pairs_is_uniform(spark):
    pairs = _pairs(spark, "sf0.001")
    model = mx.fit_softmax(pairs.limit(0))
    for r in mx.softmax_predictions(model, pairs).collect():
        assert [r[f"predicted_{g}"] for g in G] == pytest.approx([1 / 3] * 3)


def test_boosted_without_rounds_is_the_training_mean(spark):
    train = _pairs(spark, "sf0.001").filter(F.col("split") == "train")
    model = mx.fit_boosted(train, BoostParams(rounds=0))
    means = train.agg(*[F.avg(f"response_{g}").alias(g) for g in G]).first()
    for r in mx.boosted_predictions(model, train).collect():
        for g in G:
            assert r[f"predicted_{g}"] == pytest.approx(means[g] / sum(means), abs=1e-12)


def test_boosted_save_and_load_score_the_same(spark):
    pairs = _pairs(spark, "sf0.001")
    model = mx.fit_boosted(pairs.filter(F.col("split") == "train"), BoostParams(rounds=3))
    path = run_dir(spark, "model-test")
    mx.save_model(model, path)
    again = mx.load_model(path)
    a = spark_rows(mx.boosted_predictions(model, pairs))
    b = spark_rows(mx.boosted_predictions(again, pairs))
    assert_same_rows(a, b, rel=0, abs_tol=0)
    _sums_to_one(mx.boosted_predictions(model, pairs))


def test_both_learners_beat_a_constant_on_a_planted_signal(spark):
    feats = fx.season_features(read_table(spark, data_dir("sf0.01"), "pitches")).filter(F.col("os_seen") > 0)
    league = feats.agg(*[F.avg(f"pitch_type_{g}").alias(g) for g in G]).first()
    # Planted: next share is 0.8 of this share plus 0.2 of the league share.
    planted = feats.select(
        "*",
        *[(0.8 * F.col(f"pitch_type_{g}") + 0.2 * F.lit(league[g])).alias(f"response_{g}") for g in G],
        F.when(F.abs(F.hash("batter_id", "game_year")) % 4 == 0, "test").otherwise("train").alias("split"),
    )
    train, test = planted.filter("split = 'train'"), planted.filter("split = 'test'")
    const = train.agg(*[F.avg(f"response_{g}").alias(g) for g in G]).first()

    def rmse(df):
        sq = sum((F.col(f"response_{g}") - F.col(f"predicted_{g}")) ** 2 for g in G)
        return df.agg(F.sqrt(F.avg(sq))).first()[0]

    baseline = rmse(test.select("*", *[F.lit(const[g]).alias(f"predicted_{g}") for g in G]))
    soft = rmse(mx.softmax_predictions(mx.fit_softmax(train), test))
    boosted = rmse(mx.boosted_predictions(mx.fit_boosted(train, BoostParams(rounds=30)), test))
    assert soft < 0.5 * baseline
    assert boosted < baseline


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_leaderboard_rows_and_persistence_values(spark, small):
    board = {r["model"]: r for r in models.model_leaderboard(spark, small).collect()}
    assert set(board) == {"persistence", "multinomial", "boosted"}
    assert sum(r["best"] for r in board.values()) == 1
    per = {r["split"]: r["rmse"] for r in panel.persistence_rmse(spark, small).collect()}
    assert board["persistence"]["train_rmse"] == per["train"]
    assert board["persistence"]["test_rmse"] == per["test"]
    best = min(board.values(), key=lambda r: (r["test_rmse"], ["persistence", "multinomial", "boosted"].index(r["model"])))
    assert best["best"]


def test_score_history_shift_and_backtest(spark, small):
    history = models.score_history(spark, small)
    summary = models.summary_csv_export(spark, small)
    cols = summary.columns
    assert history.columns[: len(cols)] == cols
    assert_same_rows(spark_rows(history.select(*cols)), spark_rows(summary))
    _sums_to_one(history)
    assert {(r["game_year"], r["in_sample"]) for r in history.select("game_year", "in_sample").collect()} <= {
        (2021, True), (2022, False), (2023, False)
    }
    for r in models.projected_shift(spark, small).groupBy("batter_id", "game_year").agg(F.sum("shift")).collect():
        assert abs(r[2]) < 1e-9
    backtest = models.model_backtest(spark, small)
    expected = run_sql(
        small,
        "WITH " + features_cte() + pairs_cte(drop_zero_os=False)
        + "\nSELECT batter_id, game_year, response_fb AS actual_fb, response_bb AS actual_bb,"
        " response_os AS actual_os FROM pairs",
    )
    assert_same_rows(spark_rows(backtest.select(*expected.columns)), expected)
    for r in backtest.collect():
        sq = sum((r[f"predicted_{g}"] - r[f"actual_{g}"]) ** 2 for g in G)
        assert math.isclose(r["sq_error"], sq, rel_tol=1e-9, abs_tol=1e-15)


def test_forecast_jobs_cover_the_same_batters(spark, small):
    boosted = models.mix_forecast_job(spark, small)
    baseline = models.persistence_forecast_export(spark, small)
    assert sorted(r[0] for r in boosted.select("BATTER_ID").collect()) == sorted(
        r[0] for r in baseline.select("BATTER_ID").collect()
    )
    _sums_to_one(boosted.toDF(*[c.lower() for c in boosted.columns]), "pitch_type")
    assert {r[0] for r in boosted.select("GAME_YEAR").distinct().collect()} == {2024}
    ids = [r[0] for r in boosted.collect()]
    assert ids == sorted(ids)


def test_model_category_error_per_group(spark, small):
    rows = models.model_category_error(spark, small).collect()
    assert {r["pitch_group"] for r in rows} == set(G)
    assert {r["split"] for r in rows} <= {"in_sample", "out_of_sample"}
    backtest = models.model_backtest(spark, small)
    for r in rows:
        subset = backtest.filter(F.col("in_sample") == (r["split"] == "in_sample"))
        errs = [b[f"actual_{r['pitch_group']}"] - b[f"predicted_{r['pitch_group']}"] for b in subset.collect()]
        assert r["pairs"] == len(errs)
        assert r["mae"] == pytest.approx(sum(abs(e) for e in errs) / len(errs), rel=1e-9)
        assert r["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / len(errs)), rel=1e-9)


def test_tree_ensemble_sums_its_trees(spark):
    train = _pairs(spark, "sf0.01").filter(F.col("split") == "train")
    columns = fx.predictor_columns()
    prep = PipelineModel(stages=[mx.imputer_stage(mx.training_means(train, columns)), mx.assembler_stage(columns)])
    prepared = prep.transform(_pairs(spark, "sf0.01"))
    tree = DecisionTreeRegressor(featuresCol=mx.FEATURES, labelCol="response_fb", maxDepth=6).fit(prepared)
    assert tree.depth > 1
    scored = mx.tree_sum([tree, tree], 0.25, "total").transform(tree.transform(prepared)).select("prediction", "total").collect()
    assert scored and all(r["total"] == pytest.approx(r["prediction"] / 2, rel=1e-12) for r in scored)


def test_replaced_pitches_lead_to_a_new_fit(spark, tmp_path):
    """The second result in one session equals a fit on the new files alone."""
    pitches = read_table(spark, data_dir("sf0.01"), "pitches")
    changed = pitches.withColumn("pitch_type", F.when(F.col("batter_id") % 2 == 0, "SL").otherwise(F.col("pitch_type")))
    for folder, rows in (("one", pitches), ("two", changed)):
        rows.write.parquet(f"{tmp_path}/{folder}/pitches.parquet")
    before = spark_rows(models.softmax_mix_model(spark, f"{tmp_path}/one"))
    changed.write.mode("overwrite").parquet(f"{tmp_path}/one/pitches.parquet")
    after = spark_rows(models.softmax_mix_model(spark, f"{tmp_path}/one"))
    fresh = spark_rows(models.softmax_mix_model(spark, f"{tmp_path}/two"))
    assert_same_rows(after, fresh, rel=1e-3, abs_tol=1e-3)
    assert not before.equals(after)


def test_only_targets_without_a_forecast_are_reported(spark):
    targets = spark.createDataFrame([("A, a", None), ("A, a ", None), ("B, b", None), ("C, c", 3), ("D, d", 4), ("E, e", None)], "player_name string, batter_id long")
    pitches = spark.createDataFrame([("A, a", 1), ("B, b", 2), ("B, b", 5), ("C, c", 3)], "player_name string, batter_id long")
    forecast = spark.createDataFrame([(1,), (2,), (3,), (5,)], "BATTER_ID long")
    left = models.unforecast_targets(targets, forecast, pitches).collect()
    assert sorted(r["player_name"] for r in left) == ["B, b", "D, d", "E, e"]


def test_boosting_rounds_start_no_more_tasks_than_their_rows_need(spark, monkeypatch):
    """Made-up training rows in six partitions: every category is boosted on a single one that holds them all."""
    seen = []

    def noting(prepared, label, prefix, params):
        seen.append((prepared.rdd.getNumPartitions(), prepared.count()))
        return 0.5, []

    monkeypatch.setattr(mx, "_boost_one", noting)
    columns = [F.col("id").cast("double").alias(c) for c in [*fx.predictor_columns(), *(f"response_{g}" for g in G)]]
    mx.fit_boosted(spark.range(60).repartition(6).select(*columns))
    assert seen == [(1, 60)] * 3
