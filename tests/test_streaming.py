"""The refresh stream ends equal to the batch feature table, across a restart and a replay."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from mixcast.operators import features as fx
from mixcast.session import run_dir
from mixcast.sources.tables import read_table
from mixcast.streaming.refresh import read_feature_table, start_feature_refresh, upsert_features
from tests.helpers import assert_same_rows, data_dir, spark_rows


def _land(pitches, landing, lo, hi):
    pitches.filter((F.col("_slice") >= lo) & (F.col("_slice") < hi)).drop("_slice").write.mode("append").parquet(landing)


def test_stream_equals_batch_after_restart(spark):
    tables = data_dir("odd")
    raw = read_table(spark, tables, "pitches")
    # Four slices in delivery order; one window over a small test table.
    order = F.percent_rank().over(Window.orderBy("loaded_at"))
    pitches = raw.withColumn("_slice", F.floor(order * 3.999)).persist()
    base = run_dir(spark, "stream-test")
    landing, table, ckpt = f"{base}/landing", f"{base}/features", f"{base}/ckpt"
    _land(pitches, landing, 0, 2)
    start_feature_refresh(spark, landing, table, ckpt, files_per_trigger=2).awaitTermination()
    _land(pitches, landing, 2, 4)
    start_feature_refresh(spark, landing, table, ckpt, files_per_trigger=2).awaitTermination()
    # A third start finds nothing new and must not change the table.
    start_feature_refresh(spark, landing, table, ckpt).awaitTermination()
    expected = spark_rows(fx.season_features(raw))
    assert_same_rows(spark_rows(read_feature_table(spark, table)), expected)
    pitches.unpersist()


def test_replaying_an_update_changes_nothing(spark):
    raw = read_table(spark, data_dir("sf0.001"), "pitches")
    totals = fx.mapped_rows(raw).groupBy("batter_id", "game_year").agg(*fx.totals_aggregations())
    table = run_dir(spark, "upsert-test")
    upsert_features(spark, totals, table, f"{table}-merged/1")
    first = spark_rows(read_feature_table(spark, table))
    upsert_features(spark, totals.filter(F.col("game_year") == 2022), table, f"{table}-merged/2")
    assert_same_rows(spark_rows(read_feature_table(spark, table)), first)
    assert_same_rows(first, spark_rows(fx.season_features(raw)))


def test_a_backlog_is_taken_in_as_one_batch(spark):
    """The season table is rewritten once for all files that have landed."""
    raw = read_table(spark, data_dir("sf0.001"), "pitches")
    base = run_dir(spark, "stream-test")
    raw.repartition(12).write.parquet(f"{base}/landing")
    query = start_feature_refresh(spark, f"{base}/landing", f"{base}/features", f"{base}/ckpt")
    query.awaitTermination()
    assert {p["batchId"] for p in query.recentProgress if p["numInputRows"]} == {0}
    assert_same_rows(spark_rows(read_feature_table(spark, f"{base}/features")), spark_rows(fx.season_features(raw)))
