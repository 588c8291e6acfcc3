"""Merging batches into partitioned tables: moved dates, restarts and cut-off overwrites."""

import datetime as dt

from pyspark.sql import functions as F

from mixcast.operators.tables import upsert_by_key
from mixcast.plans.feed import sampled_pooled_mix
from mixcast.sources.csv import read_summary_csv, write_summary_csv
from mixcast.sources.tables import PITCH_SCHEMA, read_table
from mixcast.streaming.refresh import start_feed_merge
from tests.helpers import data_dir

KEY = ("game_pk", "at_bat_number", "pitch_number")
SCHEMA = "game_pk long, at_bat_number int, pitch_number int, game_year int, game_date date, loaded_at timestamp, pitch_type string"


def _batch(spark, *rows):
    return spark.createDataFrame([(g, 1, 1, 2023, dt.date(2023, 5, day), dt.datetime(2023, 6, loaded), code) for g, day, loaded, code in rows], SCHEMA)


def _rows(spark, table):
    return sorted((r.game_pk, r.game_date.day, r.pitch_type) for r in spark.read.schema(SCHEMA).parquet(table).collect())


def test_a_pitch_whose_date_moves_is_kept_once(spark, tmp_path):
    table = f"{tmp_path}/pitches"
    upsert_by_key(spark, _batch(spark, (1, 3, 1, "FF"), (2, 4, 1, "SL")), table)
    upsert_by_key(spark, _batch(spark, (1, 5, 2, "CH")), table)
    assert _rows(spark, table) == [(1, 5, "CH"), (2, 4, "SL")]


def test_replay_after_a_removed_partition_restores_it(spark, tmp_path):
    table, merged = f"{tmp_path}/pitches", f"{tmp_path}/merged/batch=1"
    upsert_by_key(spark, _batch(spark, (1, 3, 1, "FF"), (2, 3, 1, "SL")), table)
    second = _batch(spark, (1, 3, 2, "CH"))
    upsert_by_key(spark, second, table, merged)
    (tmp_path / "pitches/game_year=2023/game_date=2023-05-03").rename(tmp_path / "lost")
    upsert_by_key(spark, second, table, merged)
    assert _rows(spark, table) == [(1, 3, "CH"), (2, 3, "SL")]


def test_an_existing_but_empty_table_folder_is_filled(spark, tmp_path):
    (tmp_path / "pitches").mkdir()
    upsert_by_key(spark, _batch(spark, (1, 3, 1, "FF")), f"{tmp_path}/pitches")
    assert _rows(spark, f"{tmp_path}/pitches") == [(1, 3, "FF")]


def test_merge_stream_resumes_without_loss_or_double_rows(spark, tmp_path):
    pitches = read_table(spark, data_dir("sf0.001"), "pitches").where("game_year = 2023 AND month(game_date) = 5")
    landing, table, progress = f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress"
    for part in (0, 1):
        pitches.where(F.pmod(F.hash("loaded_at"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(landing)
        start_feed_merge(spark, landing, table, progress, files_per_trigger=1).awaitTermination()
    stored = spark.read.schema(PITCH_SCHEMA).parquet(table)
    latest = pitches.groupBy(*KEY).agg(F.max("loaded_at").alias("loaded_at"))
    assert stored.count() == latest.count()
    assert stored.select(*KEY, "loaded_at").exceptAll(latest).count() == 0


def test_csv_keeps_spaces_around_text(spark, tmp_path):
    rows = spark.createDataFrame([(" Doe, Al ", 1), (None, 2)], "name string, n int")
    write_summary_csv(rows, f"{tmp_path}/out")
    assert sorted(map(tuple, read_summary_csv(spark, f"{tmp_path}/out", rows.schema).collect()), key=lambda r: r[1]) == [(" Doe, Al ", 1), (None, 2)]


def test_a_small_season_is_read_whole(spark):
    rows = spark.createDataFrame([(2021, "FF")] * 30 + [(2021, "SL")] * 15 + [(2021, "CH")] * 5, "game_year int, pitch_type string")
    assert {r.pitch_group: (r.share, r.sampled_rows) for r in sampled_pooled_mix(rows).collect()} == {"fb": (0.6, 50), "bb": (0.3, 50), "os": (0.1, 50)}
