"""Club reports, count-adjusted mixes, target coverage and report requests."""

import datetime as dt
from math import comb

import pytest
from pyspark.sql import functions as F

from mixcast.operators import panel as px
from mixcast.operators import reports as rx
from mixcast.operators import situations as sx
from mixcast.plans import clubs, feed, models, reports
from mixcast.session import run_dir
from tests.helpers import assert_same_rows, data_dir, plan_text, run_sql, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (feed.situation_adjusted_mix, feed.SITUATION_ADJUSTED_MIX_SQL),
    (clubs.club_change_effect, clubs.CLUB_CHANGE_EFFECT_SQL),
    (models.forecast_target_coverage, models.FORECAST_TARGET_COVERAGE_SQL),
])
def test_query_matches_sql(spark, tables, query, sql):
    actual = spark_rows(query(spark, data_dir(tables)))
    assert_same_rows(actual, run_sql(data_dir(tables), sql), columns=list(actual.columns))


def test_count_before_a_pitch(spark):
    """A made-up plate appearance: the count stops at three balls and two strikes; a correction counts once."""
    types = ["B", "S", "S", "S", None, "B", "B", "B", "X"]
    rows = [(1, 1, n, 7, 2023, "FF", t, dt.datetime(2023, 5, 1)) for n, t in enumerate(types)]
    rows.append((1, 1, 0, 7, 2023, "FF", "S", dt.datetime(2023, 5, 2)))
    schema = "game_pk long, at_bat_number int, pitch_number int, batter_id long, game_year int, pitch_type string, type string, loaded_at timestamp"
    got = sx.with_count_before(spark.createDataFrame(rows, schema)).select("balls", "strikes").collect()
    assert sorted(map(tuple, got)) == sorted([(0, 0), (0, 1), (0, 2), (0, 2), (0, 2), (0, 2), (1, 2), (2, 2), (3, 2)])


def test_expected_shares_balance_out(spark):
    mix = feed.situation_adjusted_mix(spark, data_dir("sf0.01"))
    sums = mix.groupBy("game_year", "pitch_group").agg(F.sum(F.col("difference") * F.col("pitches")).alias("s")).collect()
    assert len(sums) == 9 and all(abs(r.s) < 1e-6 for r in sums)


def test_targets_without_a_forecast_have_a_reason(spark):
    """Made-up batters: one with both seasons, one with the older season only, two of one name, one with 2021 only."""
    seasons = [(1, "A", 2022), (1, "A", 2023), (2, "B", 2022), (3, "C", 2023), (4, "C", 2023), (5, "D", 2021), (6, "E", 2022)]
    features = spark.createDataFrame(seasons, "batter_id long, player_name string, game_year int")
    targets = [("A ", None), ("A ", None), ("B", None), ("C", None), ("D", 5), ("Nobody", None), ("E", 6), ("Nobody", 3)]
    got = px.target_coverage(spark.createDataFrame(targets, "player_name string, batter_id long"), features, features).collect()
    assert {(r.player_name, r.batter_id): (r.resolved_id, r.has_forecast, r.season, r.reason) for r in got} == {
        ("A ", None): (1, True, 2023, None),
        ("B", None): (2, False, None, "no_id"),
        ("C", None): (None, False, None, "namesake"),
        ("D", 5): (5, False, None, "no_season"),
        ("Nobody", None): (None, False, None, "unknown_name"),
        ("E", 6): (6, True, 2022, None),
        ("Nobody", 3): (3, True, 2023, None),
    }


def test_report_requests_by_name_and_year(spark):
    """Made-up requests: a namesake, an older spelling, a year without data, and text that is no year."""
    names = spark.createDataFrame([("Ro, A", 1, 2022), ("Ró, A", 1, 2022), ("Ro, A", 2, 2022), ("Ró, A", 1, 2023)], "player_name string, batter_id long, game_year int")
    report = spark.createDataFrame([("x", 1, 2022, 5), ("x", 2, 2022, 6), ("x", 1, 2023, 7)], "player_name string, batter_id long, game_year int, walks int")
    asked = [("Ro, A", "2023"), ("Ró, A", "2023"), ("Ró, A", "2024"), ("ro, a", "2023"), ("Ro, A", "2024"), ("Ro, A", "next")]
    got = rx.report_lookup(spark.createDataFrame(asked, "player_name string, year_text string"), names, report).collect()
    assert sorted(tuple(r) for r in got if r.has_data) == [
        ("Ro, A", "2023", 2023, True, 1, 5), ("Ro, A", "2023", 2023, True, 2, 6), ("Ró, A", "2023", 2023, True, 1, 5), ("Ró, A", "2024", 2024, True, 1, 7),
    ]
    missing = {tuple(r) for r in got if not r.has_data}
    assert missing == {("ro, a", "2023", 2023, False, None, None), ("Ro, A", "2024", 2024, False, None, None), ("Ro, A", "next", None, False, None, None)}


def test_choice_of_model_on_made_up_errors(spark):
    """One model is better on most pairs but far off on a few; equal models leave the win to the first."""
    rows = [(m, i, 2022, "test", e) for i in range(40) for m, e in (("a", 1.0), ("b", 0.5 if i % 8 else 4.4), ("c", 1.0))]
    errors = spark.createDataFrame(rows, "model string, batter_id long, game_year int, split string, sq_error double")
    got = {r.model: r for r in px.choice_confidence(errors, ("a", "b", "c")).collect()}
    # b wins if at most 5 of 40 draws are among the 5 bad pairs: a binomial with p = 1/8.
    wins = sum(comb(40, k) * (1 / 8) ** k * (7 / 8) ** (40 - k) for k in range(6) if 0.5 * (40 - k) + 4.4 * k < 40)
    assert got["b"].win_share == pytest.approx(wins, abs=0.02)
    assert got["a"].win_share == pytest.approx(1 - got["b"].win_share) and got["c"].win_share == 0
    assert (got["a"].rmse_low, got["a"].rmse_high, got["a"].pairs) == (1.0, 1.0, 40)
    empty = px.choice_confidence(errors.limit(0), ("a", "b", "c")).collect()
    assert sorted(tuple(r) for r in empty) == [(m, 0, None, None, None, None) for m in "abc"]


def test_model_queries_on_the_small_tables(spark):
    """Report pages, club reports and the model choice share one fitted model."""
    tables = data_dir("sf0.001")
    pages = reports.report_page_lookup(spark, tables).collect()
    targets = {r[0] for r in run_sql(tables, "SELECT DISTINCT player_name FROM forecast_targets").itertuples(index=False)}
    assert {(r.player_name, r.year_text) for r in pages} == {(n, y) for n in targets for y in ("2022", "2023", "2024", "next")}
    assert all(abs(r.predicted_fb + r.predicted_bb + r.predicted_os - 1) < 1e-9 for r in pages if r.has_data)
    assert any(r.has_data for r in pages) and not any(r.has_data for r in pages if r.year_text == "next")

    out = run_dir(spark, "club-test")
    report = clubs.write_club_reports(spark, tables, out).collect()
    forecast = {r.BATTER_ID: r for r in models.mix_forecast_job(spark, tables).collect()}
    rostered = run_sql(tables, "SELECT DISTINCT team_id, person_id FROM rosters WHERE season = 2024 AND roster_type = 'fullRoster'")
    assert {(r.team_id, r.batter_id) for r in report} == {(t, p) for t, p in rostered.itertuples(index=False) if p in forecast}
    for r in report:
        assert r.projected_fb == pytest.approx(forecast[r.batter_id].PITCH_TYPE_FB)
        growth = {g: r[f"projected_{g}"] - r[f"observed_{g}"] for g in ("fb", "bb", "os")}
        assert r.prepare_for == max(growth, key=growth.get)
    one = clubs.read_club_reports(spark, out, report[0].team_id)
    assert one.count() == sum(r.team_id == report[0].team_id for r in report)
    assert f"(team_id#" in plan_text(one).split("PartitionFilters")[1].split("\n")[0]
    assert len(one.inputFiles()) >= 1 and all(f"team_id={report[0].team_id}/" in f for f in one.select("batter_id", F.input_file_name().alias("f")).toPandas().f)

    chosen = models.model_choice_confidence(spark, tables).collect()
    board = {r.model: r.test_rmse for r in models.model_leaderboard(spark, tables).collect()}
    assert {r.model: r.test_rmse for r in chosen} == board and sum(r.win_share for r in chosen) == pytest.approx(1)


def test_redraws_are_not_shuffled_to_meet_their_pairs(spark):
    """The join of the draws is a broadcast, whatever size Spark takes the pairs for."""
    errors = spark.createDataFrame([("a", i, 2022, "test", 1.0) for i in range(3)], "model string, batter_id long, game_year int, split string, sq_error double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "BroadcastHashJoin" in plan_text(px.choice_confidence(errors, ("a", "b"), redraws=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
