"""Writing and merging Parquet tables that live in a shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.operators.merge import latest_whole_rows, merge_rows
from mixcast.operators.quality import PITCH_KEY
from mixcast.session import run_dir

# Partitions that a task writes to at once before it sorts the rest of its rows.
OPEN_FILES = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RunFolders:
    """Folders that this run wrote for its batches, removed once later batches no longer need them."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, []

    def add(self, path: str) -> None:
        self._made.append(path)

    def remove_but(self, last: int) -> None:
        """Remove all folders added but the ``last`` ones."""
        while len(self._made) > last:
            hpath = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(0))
            hpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def rebalanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows grouped by the table's partition values before a partitioned write.

    Without it every task writes one file into each partition it holds rows
    for, which is tasks times partitions small files. The rebalance shuffle
    gathers each partition's rows, and AQE splits a partition that is larger
    than the advisory size over several tasks and merges small ones, so a hot
    partition is not written by one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path``; a rerun never leaves rows of an earlier run.

    The write stays map-only: meant for a few partition values (a status and a
    season), where each scan task writes a few files of useful size. A task
    keeps the files of up to ``OPEN_FILES`` partitions open and writes rows as
    they come, so it need not hold and sort all its rows first.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        writer.parquet(path)
    finally:
        conf.set(setting, before)


def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned table back with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file at ``path``: changes whenever the data does."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def replace_partitions(spark: SparkSession, merged: DataFrame, staged: str, table: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Overwrite the table's partitions that ``merged`` has rows for, in a way that can be repeated.

    The overwrite removes a partition before the new one is in place, and
    ``merged`` is computed from the table itself. So it is first written to
    ``staged``, a folder named after the batch. If the job dies during the
    overwrite, running the batch again finds that folder complete and only
    repeats the overwrite. Returns the merged rows.
    """
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        merged.write.mode("overwrite").parquet(staged)
    ready = spark.read.schema(merged.schema).parquet(staged)
    (
        rebalanced(ready, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table)
    )
    return ready


def upsert_by_key(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    merged: str | None = None,
    key: tuple[str, ...] = PITCH_KEY,
    partition_by: tuple[str, ...] = ("game_year", "game_date"),
) -> None:
    """Merge ``batch`` into the table at ``table``: latest delivery per key wins.

    Only the partitions that the batch touches are read and rewritten: those of
    its own dates, and those where the table holds one of its keys under another
    date. Replaying a batch leaves the table unchanged. To run a batch again
    after a crash, name the same ``merged`` folder (see ``replace_partitions``).
    """
    if not path_exists(spark, table):
        # Nothing to lose yet: a rerun of the first batch writes the table anew.
        overwrite = rebalanced(latest_whole_rows(batch, key), partition_by).write.mode("overwrite")
        overwrite.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(table)
        return
    merged = merged or run_dir(spark, "merged-batch")
    last = partition_by[-1]
    stored = spark.read.schema(batch.schema).parquet(table).select(*batch.columns)
    moved = stored.select(*key, *partition_by).join(batch.select(*key), list(key), "left_semi").select(*partition_by)
    # One row per event date: bounded by the calendar, not by the rows.
    touched = batch.select(*partition_by).union(moved).distinct().collect()
    existing = stored.filter(F.col(last).isin([r[last] for r in touched]))
    ready = replace_partitions(spark, merge_rows(existing, batch, key), merged, table, partition_by)
    filled = {tuple(r) for r in ready.select(*partition_by).distinct().collect()}
    rest = [c for c in batch.columns if c not in partition_by]
    for row in touched:
        if tuple(row) not in filled:
            # All its rows moved to other dates: an empty file takes the place of the old ones.
            folder = "/".join(f"{name}={value}" for name, value in zip(partition_by, row))
            batch.select(*rest).limit(0).write.mode("overwrite").parquet(f"{table}/{folder}")
