"""Forecasts for the rest of a season."""

import numpy as np
from pyspark.sql import functions as F

from mixcast.operators import rest_of_season as rs
from mixcast.plans import models
from mixcast.plans.sql_text import GROUP_CASE, MAPPED_CODES
from mixcast.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, run_sql, spark_rows

GROUPS = ("fb", "bb", "os")
SEEN = f"""WITH m AS (
  SELECT batter_id, month(game_date) AS month, {GROUP_CASE} AS g FROM pitches
  WHERE game_year = 2023 AND game_date IS NOT NULL AND pitch_type IN ({MAPPED_CODES})
), turns AS (SELECT DISTINCT month AS turn FROM m)
SELECT batter_id, turn AS month, count(*) FILTER (WHERE month <= turn) AS pitches_so_far,
  {", ".join(f"avg(CAST(g = '{g}' AS INT)) FILTER (WHERE month <= turn) AS so_far_{g}" for g in GROUPS)},
  count(*) FILTER (WHERE month > turn) AS pitches_left,
  {", ".join(f"avg(CAST(g = '{g}' AS INT)) FILTER (WHERE month > turn) AS actual_{g}" for g in GROUPS)}
FROM m, turns GROUP BY batter_id, turn HAVING pitches_so_far > 0"""


def test_observed_columns_match_sql(spark):
    for tables in ("sf0.01", "odd"):
        expected = run_sql(data_dir(tables), SEEN)
        got = models.rest_of_season_forecast(spark, data_dir(tables))
        assert_same_rows(spark_rows(got.select(*expected.columns)), expected)
        sums = got.select(sum(F.col(f"predicted_{g}") for g in GROUPS).alias("s"), F.least(*[f"predicted_{g}" for g in GROUPS]).alias("low")).collect()
        assert all(abs(r.s - 1) < 1e-9 and r.low >= 0 for r in sums)


def test_error_is_below_both_baselines(spark):
    """Against the mix so far and the mix of the season before, weighted by the pitches that were left."""
    counts = rs.monthly_counts(read_table(spark, data_dir("sf0.1"), "pitches")).checkpoint()
    found = rs.rest_of_season(counts, 2023).where("pitches_left > 0").toPandas()
    before = rs.season_so_far(counts, 2023).toPandas().set_index(["batter_id", "month"]).loc[list(zip(found.batter_id, found.month))]
    own, league = (before[[f"{side}_{g}" for g in GROUPS]].to_numpy(float) for side in ("before", "league"))
    own = np.where(own.sum(axis=1, keepdims=True) > 0, own, league)

    def error(shares):
        missed = ((shares - found[[f"actual_{g}" for g in GROUPS]].to_numpy()) ** 2).sum(axis=1)
        return np.sqrt(np.average(missed, weights=found.pitches_left))

    baselines = error(found[[f"so_far_{g}" for g in GROUPS]].to_numpy()), error(own / own.sum(axis=1, keepdims=True))
    assert error(found[[f"predicted_{g}" for g in GROUPS]].to_numpy()) <= 0.9 * min(baselines)


def test_later_months_change_no_forecast(spark):
    counts = rs.monthly_counts(read_table(spark, data_dir("sf0.01"), "pitches")).checkpoint()
    columns = ["batter_id", "month", *[f"predicted_{g}" for g in GROUPS]]
    whole = rs.rest_of_season(counts, 2023).where("month <= 5").select(*columns)
    cut = rs.rest_of_season(counts.where("game_year < 2023 OR month <= 5"), 2023).select(*columns)
    assert_same_rows(spark_rows(cut), spark_rows(whole))
    assert rs.rest_of_season(counts.limit(0), 2023).count() == 0


def test_rerun_replaces_one_month(spark, tmp_path):
    out = f"{tmp_path}/forecasts"
    first = models.write_rest_of_season(spark, data_dir("sf0.001"), out)
    rows, files = spark_rows(first), set(first.inputFiles())
    again = models.write_rest_of_season(spark, data_dir("sf0.001"), out, month=6)
    changed = files ^ set(again.inputFiles())
    assert changed and all("month=6" in f for f in changed)
    assert_same_rows(spark_rows(spark.read.schema(first.schema).parquet(out).select(*first.columns)), rows)
