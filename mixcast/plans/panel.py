"""Pairs, the persistence baseline, scoring rows, target and name resolution, rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import features as fx
from mixcast.operators import panel as px
from mixcast.plans.sql_text import MAPPED_CODES, features_cte, pairs_cte, summary_cte, totals_cte
from mixcast.sources.tables import read_table
from mixcast.spec import FORECAST_PERIOD, LATEST_PERIOD


def _pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pitches")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.season_features(_pitches(spark, tables_dir))


def next_season_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.next_period_pairs(_features(spark, tables_dir))


def persistence_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.persistence_backtest(next_season_pairs(spark, tables_dir))


def persistence_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.composition_rmse(persistence_backtest(spark, tables_dir)).select("split", "pairs", "rmse")


def category_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.category_error(persistence_backtest(spark, tables_dir))


def pair_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.pair_coverage(fx.category_shares(fx.season_totals(_pitches(spark, tables_dir))))


def season_mix_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.mix_change(fx.category_shares(fx.season_totals(_pitches(spark, tables_dir))))


def scoring_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.scoring_set(_features(spark, tables_dir), read_table(spark, tables_dir, "forecast_targets"))


def targets_missing_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.targets_missing_latest(_pitches(spark, tables_dir), read_table(spark, tables_dir, "forecast_targets"))


def target_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.target_resolution(
        read_table(spark, tables_dir, "forecast_targets"), read_table(spark, tables_dir, "batters")
    )


def name_to_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.name_to_id(_pitches(spark, tables_dir))


def first_id_for_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.first_id_for_name(fx.mapped_rows(_pitches(spark, tables_dir)))


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.display_names(read_table(spark, tables_dir, "batters"))


def team_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row; callers narrow it to one club, season and roster type."""
    return px.team_roster(read_table(spark, tables_dir, "rosters"))


def roster_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = fx.season_summary(_pitches(spark, tables_dir))
    return px.roster_stats(read_table(spark, tables_dir, "rosters"), summary, FORECAST_PERIOD, LATEST_PERIOD)


NEXT_SEASON_PAIRS_SQL = "WITH " + features_cte() + pairs_cte() + "\nSELECT * FROM pairs"

_BACKTEST = """SELECT batter_id, game_year, split,
       pitch_type_fb AS predicted_fb, pitch_type_bb AS predicted_bb, pitch_type_os AS predicted_os,
       response_fb AS actual_fb, response_bb AS actual_bb, response_os AS actual_os,
       (response_fb - pitch_type_fb) ^ 2 + (response_bb - pitch_type_bb) ^ 2
         + (response_os - pitch_type_os) ^ 2 AS sq_error
FROM pairs"""

PERSISTENCE_BACKTEST_SQL = "WITH " + features_cte() + pairs_cte() + "\n" + _BACKTEST

PERSISTENCE_RMSE_SQL = (
    "WITH " + features_cte() + pairs_cte() + ", bt AS (" + _BACKTEST + """)
SELECT split, count(*) AS pairs, sqrt(avg(sq_error)) AS rmse FROM bt GROUP BY split"""
)

CATEGORY_ERROR_SQL = (
    "WITH " + features_cte() + pairs_cte() + ", bt AS (" + _BACKTEST + """), e AS (
  SELECT split, 'fb' AS pitch_group, actual_fb - predicted_fb AS e FROM bt
  UNION ALL SELECT split, 'bb', actual_bb - predicted_bb FROM bt
  UNION ALL SELECT split, 'os', actual_os - predicted_os FROM bt
)
SELECT split, pitch_group, count(*) AS pairs, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias
FROM e GROUP BY split, pitch_group"""
)

PAIR_COVERAGE_SQL = "WITH " + totals_cte() + """
SELECT a.game_year, count(*) AS batters,
       count(*) FILTER (WHERE b.batter_id IS NULL) AS no_next,
       count(*) FILTER (WHERE b.batter_id IS NOT NULL AND a.os_seen = 0) AS zero_os,
       count(*) FILTER (WHERE b.batter_id IS NOT NULL AND a.os_seen > 0) AS paired
FROM tot a LEFT JOIN tot b ON a.batter_id = b.batter_id AND b.game_year = a.game_year + 1
WHERE a.game_year IN (2021, 2022)
GROUP BY a.game_year"""

SEASON_MIX_CHANGE_SQL = "WITH " + features_cte() + """, j AS (
  SELECT a.batter_id, a.game_year, a.pitch_type_fb AS fb_t, b.pitch_type_fb AS fb_n,
         a.pitch_type_bb AS bb_t, b.pitch_type_bb AS bb_n, a.pitch_type_os AS os_t, b.pitch_type_os AS os_n
  FROM feat a JOIN feat b ON a.batter_id = b.batter_id AND b.game_year = a.game_year + 1
)
SELECT batter_id, game_year, 'fb' AS pitch_group, fb_t AS share_t, fb_n AS share_next, fb_n - fb_t AS change FROM j
UNION ALL SELECT batter_id, game_year, 'bb', bb_t, bb_n, bb_n - bb_t FROM j
UNION ALL SELECT batter_id, game_year, 'os', os_t, os_n, os_n - os_t FROM j"""

SCORING_SET_SQL = "WITH " + features_cte() + """, tgt AS (
  SELECT DISTINCT batter_id FROM forecast_targets WHERE batter_id IS NOT NULL
)
SELECT *, false AS fallback FROM feat WHERE game_year = 2023
UNION ALL
SELECT *, true AS fallback FROM feat f WHERE game_year = 2022
  AND batter_id IN (SELECT batter_id FROM tgt)
  AND batter_id NOT IN (SELECT batter_id FROM feat WHERE game_year = 2023)"""

TARGETS_MISSING_LATEST_SQL = f"""WITH seasons AS (
  SELECT DISTINCT batter_id, game_year FROM pitches WHERE pitch_type IN ({MAPPED_CODES})
), names AS (
  SELECT player_name, count(DISTINCT batter_id) AS ids, min(batter_id) AS only_id FROM pitches GROUP BY player_name
), t AS (
  SELECT DISTINCT player_name, batter_id FROM forecast_targets
), r AS (
  SELECT t.player_name, t.batter_id,
         CASE WHEN t.batter_id IS NOT NULL THEN t.batter_id WHEN n.ids = 1 THEN n.only_id END AS resolved_id
  FROM t LEFT JOIN names n ON n.player_name = regexp_replace(t.player_name, '^\\s+|\\s+$', '', 'g')
)
SELECT r.player_name, r.batter_id, r.resolved_id,
       (SELECT max(game_year) FROM seasons s WHERE s.batter_id = r.resolved_id AND s.game_year < 2023) AS latest_season,
       CASE WHEN r.resolved_id IS NULL THEN 'unmatched'
            WHEN (SELECT max(game_year) FROM seasons s WHERE s.batter_id = r.resolved_id AND s.game_year < 2023)
                 IS NOT NULL THEN 'fallback'
            ELSE 'no_season' END AS reason
FROM r
WHERE r.resolved_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM seasons s WHERE s.batter_id = r.resolved_id AND s.game_year = 2023)"""

TARGET_RESOLUTION_SQL = """WITH t AS (
  SELECT player_name, batter_id, count(*) AS copies,
         regexp_replace(player_name, '^\\s+|\\s+$', '', 'g') AS name_key
  FROM forecast_targets GROUP BY player_name, batter_id
), n AS (
  SELECT player_name, count(*) AS n, min(batter_id) AS only_id FROM batters GROUP BY player_name
), s AS (
  SELECT t.*, CASE
    WHEN t.batter_id IS NOT NULL AND t.batter_id IN (SELECT batter_id FROM batters) THEN 'id_ok'
    WHEN t.batter_id IS NOT NULL THEN 'id_unknown'
    WHEN n.n = 1 THEN 'name_ok' WHEN n.n > 1 THEN 'ambiguous' ELSE 'name_unknown' END AS status, n.only_id
  FROM t LEFT JOIN n ON n.player_name = t.name_key
)
SELECT player_name, batter_id, name_key,
       CASE status WHEN 'id_ok' THEN batter_id WHEN 'name_ok' THEN only_id END AS resolved_id, status, copies
FROM s"""

NAME_TO_ID_SQL = """WITH p AS (
  SELECT player_name, batter_id, count(*) AS rows, min(game_year) AS first_year, max(game_year) AS last_year
  FROM pitches GROUP BY player_name, batter_id
)
SELECT *, count(*) OVER (PARTITION BY player_name) AS ids_for_name,
       count(*) OVER (PARTITION BY batter_id) AS names_for_id
FROM p"""

FIRST_ID_FOR_NAME_SQL = f"""WITH m AS (SELECT * FROM pitches WHERE pitch_type IN ({MAPPED_CODES})),
first AS (SELECT player_name, min(game_year) AS y FROM m GROUP BY player_name)
SELECT m.player_name, min(m.batter_id) AS batter_id
FROM m JOIN first f ON m.player_name = f.player_name AND m.game_year = f.y
GROUP BY m.player_name"""

DISPLAY_NAMES_SQL = """SELECT batter_id, player_name,
       regexp_replace(player_name, '^(.*),\\s*(.*)$', '\\2 \\1') AS display_name
FROM batters"""

TEAM_ROSTER_SQL = """SELECT person_id, team_id, season, roster_type, position, jersey_number, status FROM rosters"""

ROSTER_SEASON_STATS_SQL = "WITH " + summary_cte() + """, members AS (
  SELECT DISTINCT team_id, person_id FROM rosters WHERE season = 2024 AND roster_type = 'fullRoster'
)
SELECT m.team_id, s.* FROM members m JOIN summ s ON s.batter_id = m.person_id AND s.game_year = 2023"""

