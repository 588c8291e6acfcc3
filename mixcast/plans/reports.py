"""Report tables: catalog, observed mix, stat card and projected mix per batter and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators import features as fx
from mixcast.operators import reports as rx
from mixcast.plans import models
from mixcast.plans.sql_text import summary_cte
from mixcast.sources.tables import read_table
from mixcast.spec import PITCH_MIX, REPORT_YEARS


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.season_summary(read_table(spark, tables_dir, "pitches"))


def report_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.report_catalog(_summary(spark, tables_dir))


def observed_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.observed_mix_report(_summary(spark, tables_dir))


def stat_card_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.stat_card_report(_summary(spark, tables_dir))


def projected_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rx.projected_mix_report(models.scored_history(spark, tables_dir))


def report_page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report page for a batch of requests: every forecast target with every year on offer.

    'next' is what the page sends before a year is chosen; it finds nothing.
    """
    targets = read_table(spark, tables_dir, "forecast_targets").select("player_name").distinct()
    years = F.array(*[F.lit(str(y)) for y in REPORT_YEARS], F.lit("next"))
    names = rx.carried_names(fx.mapped_rows(read_table(spark, tables_dir, "pitches")))
    history = models.scored_history(spark, tables_dir).select(
        "player_name", "batter_id", "game_year", "at_bats", "strikeouts", "home_runs", "walks", "wOBA", "BABIP", "ISO",
        *[f"{kind}_{g}" for kind in ("pitch_type", "predicted") for g in PITCH_MIX.suffixes],
    )
    return rx.report_lookup(targets.select("player_name", F.explode(years).alias("year_text")), names, history)


_DISPLAY = r"regexp_replace(player_name, '^(.*),\s*(.*)$', '\2 \1')"

REPORT_CATALOG_SQL = "WITH " + summary_cte() + """, b AS (
  SELECT batter_id, min(player_name) AS player_name FROM summ GROUP BY batter_id
)
SELECT b.batter_id, b.player_name, y.report_year,
       EXISTS (SELECT 1 FROM summ s WHERE s.batter_id = b.batter_id AND s.game_year = y.report_year - 1)
         AS has_observed
FROM b, (VALUES (2022), (2023), (2024)) y(report_year)"""

OBSERVED_MIX_REPORT_SQL = "WITH " + summary_cte() + f"""
SELECT batter_id, CAST(game_year + 1 AS INTEGER) AS report_year, c.ordinal, c.category,
       CASE c.ordinal WHEN 1 THEN pitch_type_fb WHEN 2 THEN pitch_type_bb ELSE pitch_type_os END AS share,
       CAST(CAST(round_even(share * 100, 0) AS BIGINT) AS VARCHAR) || ' %' AS label,
       {_DISPLAY} || ' Pitch Mix in ' || game_year AS title
FROM summ, (VALUES (1, 'Fastballs'), (2, 'Breaking Balls'), (3, 'Off-Speed Pitches')) c(ordinal, category)"""

STAT_CARD_REPORT_SQL = "WITH " + summary_cte() + f""", card AS (
  SELECT batter_id, game_year, player_name, s.ordinal, s.stat, s.decimals, s.hi,
         CAST(CASE s.ordinal WHEN 1 THEN at_bats WHEN 2 THEN strikeouts WHEN 3 THEN home_runs
              WHEN 4 THEN walks WHEN 5 THEN wOBA WHEN 6 THEN BABIP ELSE ISO END AS DOUBLE) AS value
  FROM summ, (VALUES (1, 'at_bats', 0, NULL), (2, 'strikeouts', 0, NULL), (3, 'home_runs', 0, 62.0),
                     (4, 'walks', 0, 129.0), (5, 'wOBA', 3, 0.4586411), (6, 'BABIP', 3, 0.3179572),
                     (7, 'ISO', 3, 0.3161004)) s(ordinal, stat, decimals, hi)
)
SELECT batter_id, CAST(game_year + 1 AS INTEGER) AS report_year, ordinal, stat, value,
       CASE WHEN decimals = 0 THEN format('{{:,.0f}}', value) ELSE format('{{:,.3f}}', value) END AS formatted,
       CASE WHEN value BETWEEN 0 AND hi THEN value / hi END AS scaled,
       {_DISPLAY} || ' Stats in ' || game_year AS title
FROM card"""
