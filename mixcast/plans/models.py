"""Model jobs: fit, compare, score and forecast next season's pitch mix.

A fitted model is kept per session and state of the pitch files, so the queries
that share one fit (leaderboard, scored history, backtest, reports) train it
once, and files that were replaced or added lead to a new fit.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.operators import features as fx
from mixcast.operators import models as mx
from mixcast.operators import panel as px
from mixcast.operators import rest_of_season as rs
from mixcast.operators.tables import file_state, rebalanced
from mixcast.plans.sql_text import features_cte, summary_cte
from mixcast.session import run_dir, shared_dir
from mixcast.sources.csv import read_summary_csv, write_sorted_csv, write_summary_csv
from mixcast.sources.tables import read_table, table_path
from mixcast.spec import FORECAST_PERIOD, LATEST_PERIOD, PITCH_MIX, TRAIN_PERIOD, BoostParams

SPEC = PITCH_MIX
KEYS = [SPEC.entity, SPEC.period]
PREDICTED = [f"predicted_{g}" for g in SPEC.suffixes]
MODEL_ORDER = ("persistence", "multinomial", "boosted")

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("BATTER_ID", T.LongType()),
        T.StructField("PLAYER_NAME", T.StringType()),
        T.StructField("GAME_YEAR", T.IntegerType()),
        T.StructField("PITCH_TYPE_FB", T.DoubleType()),
        T.StructField("PITCH_TYPE_BB", T.DoubleType()),
        T.StructField("PITCH_TYPE_OS", T.DoubleType()),
    ]
)

_fitted: dict[tuple, PipelineModel] = {}
_fit_lock = threading.Lock()


def season_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season totals computed once and checkpointed to the shared folder.

    Features, summary and pairs are projections of these totals, so the pitch
    feed is aggregated a single time per job and later stages read the small
    checkpointed table instead of recomputing it.
    """
    shared_dir(spark)
    return fx.season_totals(read_table(spark, tables_dir, "pitches")).checkpoint(eager=True)


def _cached_fit(spark: SparkSession, tables_dir: str, kind: str, fit) -> PipelineModel:
    key = (spark.sparkContext.applicationId, file_state(spark, table_path(tables_dir, "pitches")), kind)
    with _fit_lock:
        if key not in _fitted:
            _fitted[key] = fit()
        return _fitted[key]


def boosted_model(spark: SparkSession, tables_dir: str, totals: DataFrame | None = None,
                  params: BoostParams = BoostParams()) -> PipelineModel:
    def fit():
        t = totals if totals is not None else season_tables(spark, tables_dir)
        train = px.next_period_pairs(fx.features_from_totals(t)).filter(F.col("split") == "train")
        return mx.fit_boosted(train, params)

    return _cached_fit(spark, tables_dir, ("boosted", params.max_depth, params.rounds, params.learning_rate, params.seed), fit)


def softmax_model(spark: SparkSession, tables_dir: str, totals: DataFrame | None = None) -> PipelineModel:
    def fit():
        t = totals if totals is not None else season_tables(spark, tables_dir)
        train = px.next_period_pairs(fx.features_from_totals(t)).filter(F.col("split") == "train")
        return mx.fit_softmax(train)

    return _cached_fit(spark, tables_dir, ("softmax",), fit)


def _pairs(totals: DataFrame) -> DataFrame:
    return px.next_period_pairs(fx.features_from_totals(totals))


def softmax_mix_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial model's next-season shares for every train and test pair."""
    totals = season_tables(spark, tables_dir)
    model = softmax_model(spark, tables_dir, totals)
    scored = mx.softmax_predictions(model, _pairs(totals))
    return scored.select(*KEYS, "split", *PREDICTED)


def softmax_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients, standard errors, score and log-likelihood of the multinomial fit."""
    totals = season_tables(spark, tables_dir)
    train = _pairs(totals).filter(F.col("split") == "train")
    return mx.softmax_summary(softmax_model(spark, tables_dir, totals), train)


def boosted_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted model's normalised next-season shares for every train and test pair."""
    totals = season_tables(spark, tables_dir)
    model = boosted_model(spark, tables_dir, totals)
    return mx.boosted_predictions(model, _pairs(totals)).select(*KEYS, "split", *PREDICTED)


def _with_error(scored: DataFrame, model: str) -> DataFrame:
    sq = sum((F.col(f"response_{g}") - F.col(f"predicted_{g}")) ** 2 for g in SPEC.suffixes)
    return scored.select(F.lit(model).alias("model"), *KEYS, "split", sq.alias("sq_error"))


def model_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The squared error of each of the three forecasters on every pair."""
    totals = season_tables(spark, tables_dir)
    pairs = _pairs(totals)
    persistence = pairs.select(
        *KEYS, "split", *[f"response_{g}" for g in SPEC.suffixes],
        *[F.col(f"pitch_type_{g}").alias(f"predicted_{g}") for g in SPEC.suffixes],
    )
    softmax = mx.softmax_predictions(softmax_model(spark, tables_dir, totals), pairs)
    # The boosted scores are checkpointed (one row per pair): the union and pivot below then plan
    # against a small table instead of the model's tree expressions.
    boosted = mx.boosted_predictions(boosted_model(spark, tables_dir, totals), pairs).select(
        *KEYS, "split", *[f"response_{g}" for g in SPEC.suffixes], *PREDICTED
    ).checkpoint(eager=True)
    return (
        _with_error(persistence, "persistence")
        .unionByName(_with_error(softmax, "multinomial"))
        .unionByName(_with_error(boosted, "boosted"))
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test composition RMSE of the three forecasters; best = lowest test RMSE."""
    board = (
        px.composition_rmse(model_errors(spark, tables_dir), by=("model", "split"))
        .groupBy("model")
        .pivot("split", ["train", "test"])
        .agg(F.first("rmse"))
        .withColumnRenamed("train", "train_rmse")
        .withColumnRenamed("test", "test_rmse")
    )
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    # Three rows: ranking them in one partition is bounded by the number of models.
    rank = F.row_number().over(Window.orderBy(F.col("test_rmse").asc_nulls_last(), order))
    return board.withColumn("best", rank == 1).select("model", "train_rmse", "test_rmse", "best")


def model_choice_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each forecaster would have the lowest error had the test batters been others like them."""
    return px.choice_confidence(model_errors(spark, tables_dir).where(F.col("split") == "test"), MODEL_ORDER)


def scored_history(spark: SparkSession, tables_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Every batter-season's summary with the boosted forecast for the following season."""
    totals = totals if totals is not None else season_tables(spark, tables_dir)
    summary_cols = fx.summary_from_totals(totals).columns
    base = fx.summary_with_predictors(totals)
    scored = mx.boosted_predictions(boosted_model(spark, tables_dir, totals), base)
    return scored.select(
        *summary_cols, *PREDICTED, (F.col(SPEC.period) == TRAIN_PERIOD).alias("in_sample")
    )


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored summary, written as CSV with NA for missing values, and read back."""
    history = scored_history(spark, tables_dir)
    out = run_dir(spark, "score_history")
    write_summary_csv(history, out)
    return read_summary_csv(spark, out, history.schema)


def projected_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batter-season and group: projected next-season share minus the observed share."""
    history = scored_history(spark, tables_dir)
    rows = [
        F.struct(
            F.lit(g).alias("pitch_group"),
            F.col(f"pitch_type_{g}").alias("observed"),
            F.col(f"predicted_{g}").alias("projected"),
        )
        for g in SPEC.suffixes
    ]
    return history.select(*KEYS, F.inline(F.array(*rows))).withColumn(
        "shift", F.col("projected") - F.col("observed")
    )


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each past boosted forecast beside the mix that followed (no support filter)."""
    totals = season_tables(spark, tables_dir)
    history = scored_history(spark, tables_dir, totals)
    shares = fx.category_shares(totals)
    actual = px.next_shares(shares, SPEC, "actual")
    joined = history.select(*KEYS, *PREDICTED, "in_sample").join(actual, KEYS, "inner")
    return joined.select(
        *KEYS, *PREDICTED, *[f"actual_{g}" for g in SPEC.suffixes],
        px.squared_error(SPEC).alias("sq_error"), "in_sample",
    )


def model_category_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: RMSE, mean absolute error and bias of the boosted forecasts against what followed.

    Rows are split into in-sample forecasts (made from training seasons) and
    out-of-sample ones, so the per-group accuracy is read from held-out rows.
    """
    backtest = model_backtest(spark, tables_dir).withColumn(
        "split", F.when(F.col("in_sample"), F.lit("in_sample")).otherwise(F.lit("out_of_sample"))
    )
    return px.category_error(backtest)


def _forecast_frame(scored: DataFrame, share_prefix: str) -> DataFrame:
    return scored.select(
        F.col(SPEC.entity).alias("BATTER_ID"),
        F.col(SPEC.name).alias("PLAYER_NAME"),
        F.lit(FORECAST_PERIOD).cast("int").alias("GAME_YEAR"),
        *[F.col(f"{share_prefix}_{g}").alias(f"PITCH_TYPE_{g.upper()}") for g in SPEC.suffixes],
    )


def unforecast_targets(targets: DataFrame, forecast: DataFrame, pitches: DataFrame) -> DataFrame:
    """Distinct targets that got no forecast row.

    A target without an id stands for the one batter who carries its name in
    ``pitches``; with no or several such batters, it has no forecast.
    """
    resolved = px.resolved_targets(targets, pitches)
    return resolved.join(forecast.select(F.col("BATTER_ID").alias("resolved_id")), "resolved_id", "left_anti").select(SPEC.name, SPEC.entity)


def write_forecast(spark: SparkSession, forecast: DataFrame, tables_dir: str, out: str) -> DataFrame:
    """Write the forecast CSV sorted by id and the targets it misses; return the CSV read back."""
    write_sorted_csv(forecast, f"{out}/forecast", "BATTER_ID")
    targets, pitches = (read_table(spark, tables_dir, name) for name in ("forecast_targets", "pitches"))
    write_summary_csv(unforecast_targets(targets, forecast, pitches), f"{out}/targets_without_forecast")
    return read_summary_csv(spark, f"{out}/forecast", FORECAST_SCHEMA)


def forecast_job(spark: SparkSession, tables_dir: str, out: str, params: BoostParams = BoostParams()) -> DataFrame:
    """Whole batch forecast with the boosted model.

    Features are aggregated and checkpointed once; the model is fitted on the
    train split with train-row means for missing predictors, saved under
    ``out/model``, and applied to the scoring set (every latest-season row plus
    the season before for targets lacking it). Writes ``out/forecast`` (one
    CSV sorted by BATTER_ID) and ``out/targets_without_forecast``.
    """
    totals = season_tables(spark, tables_dir)
    model = boosted_model(spark, tables_dir, totals, params)
    mx.save_model(model, f"{out}/model")
    targets = read_table(spark, tables_dir, "forecast_targets")
    scoring = px.scoring_set(fx.features_from_totals(totals), targets)
    forecast = _forecast_frame(mx.boosted_predictions(model, scoring), "predicted")
    return write_forecast(spark, forecast, tables_dir, out)


def mix_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_job(spark, tables_dir, run_dir(spark, "mix_forecast"))


def forecast_with_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boosted forecast of every scored batter, with the margin that held for 90% of the batters it was not fitted on."""
    totals = season_tables(spark, tables_dir)
    model = boosted_model(spark, tables_dir, totals)
    scoring = px.scoring_set(fx.features_from_totals(totals), read_table(spark, tables_dir, "forecast_targets"))
    held_out = mx.boosted_predictions(model, _pairs(totals).where(F.col("split") == "test"))
    return px.with_margins(mx.boosted_predictions(model, scoring), held_out)


def write_rest_of_season(spark: SparkSession, tables_dir: str, out: str, month: int | None = None) -> DataFrame:
    """Write each batter's forecast for the rest of the latest season, one folder per month it was made after.

    With ``month``, only that month's forecasts are made again, and those of all others stay. Returns all
    forecasts at ``out``, read back.
    """
    shared_dir(spark)
    counts = rs.monthly_counts(read_table(spark, tables_dir, "pitches")).checkpoint()
    forecasts = rs.rest_of_season(counts, LATEST_PERIOD)
    chosen = forecasts if month is None else forecasts.where(F.col("month") == month)
    writer = rebalanced(chosen, ("month",)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(out)
    return spark.read.schema(forecasts.schema).parquet(out).select(*forecasts.columns)


def rest_of_season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_rest_of_season(spark, tables_dir, run_dir(spark, "rest_of_season"))


def forecast_target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every forecast target, whether it gets a forecast, from which season, and if not, why."""
    targets, pitches = (read_table(spark, tables_dir, name) for name in ("forecast_targets", "pitches"))
    return px.target_coverage(targets, fx.features_from_totals(season_tables(spark, tables_dir)), pitches)


def persistence_forecast_job(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The forecast job with the baseline: each scored batter's latest shares carried forward."""
    totals = season_tables(spark, tables_dir)
    targets = read_table(spark, tables_dir, "forecast_targets")
    scoring = px.scoring_set(fx.features_from_totals(totals), targets)
    return write_forecast(spark, _forecast_frame(scoring, "pitch_type"), tables_dir, out)


def persistence_forecast_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persistence_forecast_job(spark, tables_dir, run_dir(spark, "persistence_forecast"))


def summary_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season summary written as one CSV (NA for missing) and read back."""
    summary = fx.season_summary(read_table(spark, tables_dir, "pitches"))
    out = run_dir(spark, "summary_csv")
    write_summary_csv(summary, out)
    return read_summary_csv(spark, out, summary.schema)


SUMMARY_CSV_EXPORT_SQL = "WITH " + summary_cte() + "\nSELECT * FROM summ"

PERSISTENCE_FORECAST_EXPORT_SQL = "WITH " + features_cte() + """, tgt AS (
  SELECT DISTINCT batter_id FROM forecast_targets WHERE batter_id IS NOT NULL
), scored AS (
  SELECT * FROM feat WHERE game_year = 2023
  UNION ALL
  SELECT * FROM feat WHERE game_year = 2022
    AND batter_id IN (SELECT batter_id FROM tgt)
    AND batter_id NOT IN (SELECT batter_id FROM feat WHERE game_year = 2023)
)
SELECT batter_id AS BATTER_ID, player_name AS PLAYER_NAME, 2024 AS GAME_YEAR,
       pitch_type_fb AS PITCH_TYPE_FB, pitch_type_bb AS PITCH_TYPE_BB, pitch_type_os AS PITCH_TYPE_OS
FROM scored"""


FORECAST_TARGET_COVERAGE_SQL = "WITH " + features_cte() + """, names AS (
  SELECT player_name, count(DISTINCT batter_id) AS ids, min(batter_id) AS only_id FROM pitches GROUP BY player_name
), given AS (
  SELECT DISTINCT batter_id FROM forecast_targets WHERE batter_id IS NOT NULL
), scored AS (
  SELECT batter_id, game_year FROM feat WHERE game_year = 2023
  UNION ALL
  SELECT batter_id, game_year FROM feat WHERE game_year = 2022 AND batter_id IN (SELECT batter_id FROM given)
    AND batter_id NOT IN (SELECT batter_id FROM feat WHERE game_year = 2023)
), resolved AS (
  SELECT t.player_name, t.batter_id, n.ids, coalesce(t.batter_id, CASE WHEN n.ids = 1 THEN n.only_id END) AS resolved_id
  FROM (SELECT DISTINCT player_name, batter_id FROM forecast_targets) t
  LEFT JOIN names n ON n.player_name = regexp_replace(t.player_name, '^\\s+|\\s+$', '', 'g')
)
SELECT r.player_name, r.batter_id, r.resolved_id, s.game_year IS NOT NULL AS has_forecast, s.game_year AS season,
  CASE WHEN s.game_year IS NOT NULL THEN NULL
       WHEN r.batter_id IS NULL AND r.ids IS NULL THEN 'unknown_name'
       WHEN r.batter_id IS NULL AND r.ids > 1 THEN 'namesake'
       WHEN EXISTS (SELECT 1 FROM feat f WHERE f.batter_id = r.resolved_id AND f.game_year = 2022) THEN 'no_id'
       ELSE 'no_season' END AS reason
FROM resolved r LEFT JOIN scored s ON s.batter_id = r.resolved_id"""
