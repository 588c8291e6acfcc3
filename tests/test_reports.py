"""Report tables and CSV exports against check SQL, plus CSV round trips of awkward text."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcast.operators import reports as rx
from mixcast.plans import models, reports
from mixcast.session import run_dir
from mixcast.sources.csv import clean_names, csv_scan, read_summary_csv, write_sorted_csv, write_summary_csv
from tests.helpers import assert_same_rows, data_dir, run_sql, spark_rows

CASES = [
    (reports.report_catalog, reports.REPORT_CATALOG_SQL),
    (reports.observed_mix_report, reports.OBSERVED_MIX_REPORT_SQL),
    (reports.stat_card_report, reports.STAT_CARD_REPORT_SQL),
    (models.summary_csv_export, models.SUMMARY_CSV_EXPORT_SQL),
    (models.persistence_forecast_export, models.PERSISTENCE_FORECAST_EXPORT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    tables_dir = data_dir(tables)
    assert_same_rows(spark_rows(query(spark, tables_dir)), run_sql(tables_dir, sql))


def test_percent_label_ties_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (0.57,), (None,)], "share double")
    got = [r[0] for r in df.select(rx.percent_label("share")).collect()]
    assert got == ["12 %", "14 %", "57 %", None]


def test_stat_card_scaling_and_format(spark):
    summary = spark.createDataFrame(
        [(1, "Doe, Jane", 2023, 1234, 200, 70, 130, 0.5, None, 0.2)],
        "batter_id long, player_name string, game_year int, at_bats long, strikeouts long, "
        "home_runs long, walks long, wOBA double, BABIP double, ISO double",
    )
    rows = {r["stat"]: r for r in rx.stat_card_report(summary).collect()}
    assert rows["at_bats"]["formatted"] == "1,234" and rows["at_bats"]["scaled"] is None
    assert rows["home_runs"]["scaled"] is None  # 70 is beyond the top of the scale (62)
    assert rows["walks"]["scaled"] is None  # 130 is beyond the top of the scale (129)
    assert rows["wOBA"]["scaled"] is None and rows["wOBA"]["formatted"] == "0.500"
    assert rows["BABIP"]["value"] is None and rows["BABIP"]["formatted"] is None
    assert rows["ISO"]["scaled"] == pytest.approx(0.2 / 0.3161004)
    assert {r["title"] for r in rows.values()} == {"Jane Doe Stats in 2023"}
    assert [r["ordinal"] for r in sorted(rows.values(), key=lambda r: r["ordinal"])] == list(range(1, 8))


def test_report_lookup_of_missing_batter_has_no_data(spark):
    report = reports.observed_mix_report(spark, data_dir("sf0.001")).withColumn("game_year", F.col("report_year") - 1)
    names = report.select(F.lit("Somebody").alias("player_name"), "batter_id", "game_year").distinct()
    asked = spark.createDataFrame([("Nobody", "2024")], "player_name string, year_text string")
    found = rx.report_lookup(asked, names, report).collect()
    assert [(r.has_data, r.batter_id, r.share) for r in found] == [(False, None, None)]


# Made-up names for the test: commas, quotes, accents, a line break and NA-like text.
AWKWARD = [
    (1, 'Núñez, José "Pepe"', 2023, 0.25),
    (2, "O'Neil, Tyrone, Jr.", 2023, None),
    (3, "Line\nBreak, Al", 2022, 1.0),
    (4, None, 2021, 0.1),
    (5, "NA-like, Nadia", 2021, 0.0),
]


def test_summary_csv_round_trip_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(AWKWARD, "batter_id long, player_name string, game_year int, share double")
    out = run_dir(spark, "csv-test")
    write_summary_csv(df, out)
    back = read_summary_csv(spark, out, df.schema)
    assert_same_rows(spark_rows(back), spark_rows(df))
    text = spark.read.text(out).collect()
    assert any("NA" == v for r in text for v in r[0].split(","))


def test_sorted_csv_has_header_quoted_strings_and_order(spark):
    df = spark.createDataFrame(AWKWARD[::-1], "batter_id long, player_name string, game_year int, share double")
    out = run_dir(spark, "csv-sorted-test")
    write_sorted_csv(df, out, "batter_id")
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert lines[0] == '"batter_id","player_name","game_year","share"'
    assert lines[1].startswith('1,"Núñez, José ""Pepe""",2023,0.25')
    back = read_summary_csv(spark, out, df.schema)
    assert [r["batter_id"] for r in back.collect()] == [1, 2, 3, 4, 5]
    assert_same_rows(spark_rows(back), spark_rows(df))


def test_csv_scan_cleans_header_names(spark):
    assert clean_names(["Game Year", "playerName", "game year", "pitch-type"]) == [
        "game_year", "player_name", "game_year_2", "pitch_type",
    ]
    out = run_dir(spark, "csv-scan-test")
    lines = ["Batter ID,Game Year,Note", '1,NA,', '2,2023,"a, b"']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(out)
    got = sorted((r.asDict() for r in csv_scan(spark, out).collect()), key=lambda r: r["batter_id"])
    assert got == [
        {"batter_id": "1", "game_year": None, "note": None},
        {"batter_id": "2", "game_year": "2023", "note": "a, b"},
    ]


def test_csv_import_finds_columns_by_name_and_stops_on_a_wrong_type(spark):
    schema = "game_pk long, des string, loaded_at timestamp_ntz"
    # Made-up text: spaces at both ends, a backslash, quotes and a line break.
    lines = ['DES,LOADED AT,GAME PK', '" a \\ ""b""', 'c ",2023-04-01 10:00:00.123456,7', '"NA",NA,""']
    out = run_dir(spark, "csv-import-test")
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(out)
    typed = spark.createDataFrame([], schema).schema
    got = [tuple(r) for r in csv_scan(spark, out, typed, multi_line=True).collect()]
    assert got == [(7, ' a \\ "b"\nc ', datetime(2023, 4, 1, 10, 0, 0, 123456)), (None, None, None)]
    wrong = spark.createDataFrame([], schema.replace("des string", "des int")).schema
    with pytest.raises(Exception, match="des is not of type int"):
        csv_scan(spark, out, wrong, multi_line=True).collect()


def test_projected_mix_report_has_a_titled_row_per_group(spark):
    scored = spark.createDataFrame(
        [(1, "Doe, Jane", 2023, 0.5, 0.3, 0.2)],
        "batter_id long, player_name string, game_year int, predicted_fb double, predicted_bb double, predicted_os double",
    )
    rows = sorted(rx.projected_mix_report(scored).collect(), key=lambda r: r["ordinal"])
    assert [(r["category"], r["label"]) for r in rows] == [("Fastballs", "50 %"), ("Breaking Balls", "30 %"), ("Off-Speed Pitches", "20 %")]
    assert {(r["report_year"], r["title"]) for r in rows} == {(2024, "Jane Doe Projected Pitch Mix in 2024")}
    assert sum(r["share"] for r in rows) == pytest.approx(1)


def test_csv_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "one file.csv").write_text('GAME PK,Walks,Name\n1,2,"a, b"\n')
    (tmp_path / "two.csv").write_text("Name,GAME PK,Walks\nc,3,NA\n")
    (tmp_path / "three.csv").write_text("Walks,Name,GAME PK,More\n5,d,4,x\n")
    schema = T.StructType([T.StructField("game_pk", T.LongType()), T.StructField("walks", T.IntegerType()), T.StructField("name", T.StringType())])
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path), schema).collect())) == [(1, 2, "a, b"), (3, None, "c"), (4, 5, "d")]
    (tmp_path / "four.csv").write_text("Name,GAME PK\ne,9\n")
    with pytest.raises(ValueError, match="walks"):
        csv_scan(spark, str(tmp_path), schema)
