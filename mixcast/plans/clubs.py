"""Reports by club: whether a change of club moves a batter's mix, and what to prepare each club's hitters for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import features as fx
from mixcast.operators import models as mx
from mixcast.operators import panel as px
from mixcast.operators.tables import rebalanced
from mixcast.plans import models
from mixcast.plans.sql_text import features_cte
from mixcast.session import run_dir
from mixcast.sources.tables import read_table
from mixcast.spec import FORECAST_PERIOD, PITCH_MIX

SPEC = PITCH_MIX


def club_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far mixes move to the next season for batters who stayed with a club, moved, or have no known club."""
    totals = fx.season_totals(read_table(spark, tables_dir, "pitches"))
    return px.change_by_group_overlap(px.mix_change(fx.category_shares(totals)), read_table(spark, tables_dir, "rosters"))


def write_club_reports(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write what each club's hitters should prepare for in the forecast season, one folder per club.

    One row per rostered batter with a forecast: the mix and results of the season that the forecast was
    made from, the projected mix, and the pitch group that is projected to grow most. A club reads its
    own folder only. Returns the whole report, read back.
    """
    totals = models.season_tables(spark, tables_dir)
    scoring = px.scoring_set(fx.features_from_totals(totals), read_table(spark, tables_dir, "forecast_targets"))
    forecast = mx.boosted_predictions(models.boosted_model(spark, tables_dir, totals), scoring)
    members = px.team_roster(read_table(spark, tables_dir, "rosters"), season=FORECAST_PERIOD, roster_type="fullRoster")
    members = members.select("team_id", F.col("person_id").alias(SPEC.entity)).distinct()
    teams = read_table(spark, tables_dir, "teams").select("team_id", "team_name")
    growth = {g: F.col(f"predicted_{g}") - F.col(f"pitch_type_{g}") for g in SPEC.suffixes}
    greatest = F.greatest(*growth.values())
    report = members.join(forecast, SPEC.entity).join(teams, "team_id", "left").select(
        "team_id", "team_name", SPEC.entity, SPEC.name, F.col(SPEC.period).alias("season"),
        *[F.col(f"pitch_type_{g}").alias(f"observed_{g}") for g in SPEC.suffixes],
        *[F.col(f"predicted_{g}").alias(f"projected_{g}") for g in SPEC.suffixes],
        *[f"avg_woba_{g}" for g in SPEC.suffixes],
        F.coalesce(*[F.when(grown == greatest, F.lit(g)) for g, grown in growth.items()]).alias("prepare_for"),
    )
    rebalanced(report, ("team_id",)).write.mode("overwrite").partitionBy("team_id").parquet(out)
    return read_club_reports(spark, out).select(*report.columns)


def read_club_reports(spark: SparkSession, path: str, team_id: int | None = None) -> DataFrame:
    """The report of one club, which reads that club's files only, or of all clubs."""
    report = spark.read.parquet(path)
    return report if team_id is None else report.where(F.col("team_id") == team_id)


def club_preparation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_club_reports(spark, tables_dir, run_dir(spark, "club_preparation"))


CLUB_CHANGE_EFFECT_SQL = "WITH " + features_cte() + """, clubs AS (
  SELECT DISTINCT person_id, season, team_id FROM rosters WHERE roster_type = 'fullRoster'
), pairs AS (
  SELECT a.batter_id, a.game_year,
    CASE WHEN NOT EXISTS (SELECT 1 FROM clubs c WHERE c.person_id = a.batter_id AND c.season = a.game_year)
           OR NOT EXISTS (SELECT 1 FROM clubs c WHERE c.person_id = a.batter_id AND c.season = a.game_year + 1) THEN 'unknown'
         WHEN EXISTS (SELECT 1 FROM clubs c JOIN clubs d ON c.person_id = d.person_id AND c.team_id = d.team_id
                      WHERE c.person_id = a.batter_id AND c.season = a.game_year AND d.season = a.game_year + 1) THEN 'stayed'
         ELSE 'moved' END AS club_change,
    unnest(['fb', 'bb', 'os']) AS pitch_group,
    unnest([b.pitch_type_fb - a.pitch_type_fb, b.pitch_type_bb - a.pitch_type_bb, b.pitch_type_os - a.pitch_type_os]) AS change
  FROM feat a JOIN feat b ON a.batter_id = b.batter_id AND b.game_year = a.game_year + 1
)
SELECT game_year, club_change, pitch_group, count(*) AS batters, avg(abs(change)) AS mean_abs_change
FROM pairs GROUP BY ALL"""
