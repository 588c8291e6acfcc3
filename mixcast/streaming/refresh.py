"""Keep the season feature table current while pitch files land during a season.

The stream keeps one running row of additive totals per (batter, season) in
Spark's checkpointed state store. Each micro-batch emits, in update mode, the
*absolute* totals of the keys it touched; ``foreachBatch`` turns them into
feature rows and upserts them into the feature table, rewriting only the
season partitions the batch touched.

* Late rows: there is no watermark, so a row counts in its ``game_year``
  however late it arrives. State is one row per batter-season, which grows
  with the number of batters and seasons, not with the number of pitches.
* Restarts: offsets and state are in the checkpoint folder. A batch replayed
  after a failure emits the same absolute totals again, so rewriting them
  leaves the table as it was: nothing is counted twice.
* Repeats: rows count exactly as in the batch feature job, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixcast.operators import features as fx
from mixcast.operators.tables import RunFolders, path_exists, replace_partitions, upsert_by_key
from mixcast.sources.tables import stream_pitches
from mixcast.spec import PITCH_MIX, MixSpec


def running_totals(stream: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Streaming aggregate of every additive total per (entity, period) over mapped rows."""
    return fx.mapped_rows(stream, spec).groupBy(spec.entity, spec.period).agg(*fx.totals_aggregations(spec))


def upsert_features(spark: SparkSession, updated_totals: DataFrame, table: str, merged: str, spec: MixSpec = PITCH_MIX) -> None:
    """Replace the feature rows of the updated keys; other rows and seasons stay as they are.

    Only the seasons present in the update are read and rewritten. ``merged`` is
    a folder named after the batch, from which a replay repeats an overwrite
    that was cut off (see ``replace_partitions``).
    """
    features = fx.features_from_totals(updated_totals, spec)
    rows = features
    if path_exists(spark, table):
        # One value per season in the update: bounded by the calendar.
        periods = [r[0] for r in updated_totals.select(spec.period).distinct().collect()]
        stored = spark.read.schema(features.schema).parquet(table).select(*features.columns)
        kept = stored.filter(F.col(spec.period).isin(periods)).join(updated_totals.select(*spec.keys), list(spec.keys), "left_anti")
        rows = kept.unionByName(features)
    replace_partitions(spark, rows, merged, table, (spec.period,))


def start_feed_merge(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Merge the pitch files that landed in ``source_dir`` into the one-row-per-pitch table, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch. A batch that was cut off runs again under its number and leaves the
    same rows, so none is lost or doubled.
    """
    stream = stream_pitches(spark, source_dir, files_per_trigger)
    made = RunFolders(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merged = f"{checkpoint.rstrip('/')}/merged/batch={batch_id}"
        upsert_by_key(spark, batch, table, merged)
        made.add(merged)
        made.remove_but(last=1)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(availableNow=True).start()


def start_feature_refresh(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    spec: MixSpec = PITCH_MIX,
) -> StreamingQuery:
    """Start the refresh stream from Parquet pitch files landing in ``source_dir``.

    Files are taken oldest first: all that have landed in one micro-batch, or
    ``files_per_trigger`` in each. With
    ``available_now`` the query processes what has landed and stops; otherwise
    it runs every ``processing_time`` until stopped. Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    stream = stream_pitches(spark, source_dir, files_per_trigger)
    made = RunFolders(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch's updated totals are staged once, so the upsert reads them
        # twice without re-running the stateful aggregate; a replay of the
        # same batch id overwrites its own staging folder.
        staged = f"{checkpoint.rstrip('/')}/staged/batch={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        updated = spark.read.parquet(staged)
        if not updated.isEmpty():
            merged = f"{checkpoint.rstrip('/')}/merged/batch={batch_id}"
            upsert_features(spark, updated, table, merged, spec)
            made.add(merged)
        made.add(staged)
        # Those of this batch stay: it may be run again.
        made.remove_but(last=2)

    writer = (
        running_totals(stream, spec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_feature_table(spark: SparkSession, table: str, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The refreshed feature table with its columns in feature-table order and types."""
    columns = [spec.entity, spec.name, spec.period] + fx.feature_columns(spec)
    df = spark.read.parquet(table)
    return df.select(*[F.col(c).cast("int").alias(c) if c == spec.period else F.col(c) for c in columns])
