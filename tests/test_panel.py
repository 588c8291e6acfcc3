"""Pairs, baseline, scoring set, resolution and roster queries against check SQL."""

import pytest

from mixcast.plans import panel
from tests.helpers import assert_same_rows, data_dir, run_sql, spark_rows

CASES = [
    (panel.next_season_pairs, panel.NEXT_SEASON_PAIRS_SQL),
    (panel.persistence_backtest, panel.PERSISTENCE_BACKTEST_SQL),
    (panel.persistence_rmse, panel.PERSISTENCE_RMSE_SQL),
    (panel.category_error, panel.CATEGORY_ERROR_SQL),
    (panel.pair_coverage, panel.PAIR_COVERAGE_SQL),
    (panel.season_mix_change, panel.SEASON_MIX_CHANGE_SQL),
    (panel.scoring_set, panel.SCORING_SET_SQL),
    (panel.targets_missing_latest, panel.TARGETS_MISSING_LATEST_SQL),
    (panel.target_resolution, panel.TARGET_RESOLUTION_SQL),
    (panel.name_to_id, panel.NAME_TO_ID_SQL),
    (panel.first_id_for_name, panel.FIRST_ID_FOR_NAME_SQL),
    (panel.display_names, panel.DISPLAY_NAMES_SQL),
    (panel.team_roster, panel.TEAM_ROSTER_SQL),
    (panel.roster_season_stats, panel.ROSTER_SEASON_STATS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    tables_dir = data_dir(tables)
    actual = spark_rows(query(spark, tables_dir))
    expected = run_sql(tables_dir, sql)
    assert_same_rows(actual, expected)


def test_display_name_edge_cases(spark):
    from mixcast.functions.columns import display_name

    names = ["Doe Jr., Al", "Núñez,Jo", "Solo", "a, b, c", "O'Neil, Tyrone"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(display_name("n")).collect()]
    assert got == ["Al Doe Jr.", "Jo Núñez", "Solo", "c a, b", "Tyrone O'Neil"]


def test_pairs_never_skip_a_season(spark):
    from pyspark.sql import functions as F

    from mixcast.operators import panel as px

    feats = spark.createDataFrame(
        [(1, "A", 2021, 10, 5, 1, 0.5, 0.4, 0.1), (1, "A", 2023, 10, 5, 1, 0.6, 0.3, 0.1),
         (2, "B", 2021, 10, 5, 1, 0.5, 0.4, 0.1), (2, "B", 2022, 10, 5, 0, 0.2, 0.8, 0.0)],
        "batter_id long, player_name string, game_year int, pitches long, at_bats long, os_seen long, "
        "pitch_type_fb double, pitch_type_bb double, pitch_type_os double",
    )
    pairs = px.next_period_pairs(feats)
    assert [(r.batter_id, r.game_year, r.split) for r in pairs.collect()] == [(2, 2021, "train")]
    cov = {r.game_year: (r.batters, r.no_next, r.zero_os, r.paired) for r in px.pair_coverage(feats).collect()}
    assert cov == {2021: (2, 1, 0, 1), 2022: (1, 1, 0, 0)}
    assert pairs.filter(F.col("response_fb") != 0.2).count() == 0


def test_pairs_scan_the_events_once(spark):
    from tests.helpers import plan_text

    plan = plan_text(panel.next_season_pairs(spark, data_dir("sf0.001")), "simple")
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange ") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
