"""Jobs and checks over the raw pitch feed: ingest, quarantine, merge, profiles."""

from __future__ import annotations

import random
from statistics import NormalDist
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixcast.operators import features as fx
from mixcast.operators import quality as qx
from mixcast.operators import situations as sx
from mixcast.operators.merge import latest_delivery
from mixcast.operators.quality import PITCH_KEY
from mixcast.operators.tables import overwrite_table, read_partitioned, upsert_by_key
from mixcast.plans.sql_text import GROUP_CASE, MAPPED_CODES, features_cte
from mixcast.session import run_dir, shared_dir
from mixcast.sources.csv import csv_scan
from mixcast.sources.tables import PITCH_SCHEMA, read_pitches, read_table, table_path
from mixcast.spec import PITCH_MIX

PITCH_COLUMNS = [f.name for f in PITCH_SCHEMA.fields]
QUARANTINE_COLUMNS = [
    "batter_id", "game_pk", "at_bat_number", "pitch_number", "loaded_at", "pitch_type", "pitch_name", "reason",
]


def _pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pitches")


def ingest_pitches(spark: SparkSession, pitches_path: str, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Ingest job: split the raw feed into curated and quarantined rows in one pass.

    The feed is read with its declared schema, so a column stored with another
    type fails the job. Every row is written once, under
    ``ingest_status=curated`` (mapped code, with its category label) or
    ``ingest_status=quarantine`` (with the reason), each partitioned by season.
    A rerun replaces the output. Returns (curated, quarantine) read back.
    """
    raw = read_pitches(spark, pitches_path)
    reason = qx.quarantine_reason()
    labelled = raw.select(
        *PITCH_COLUMNS,
        fx.category_label(PITCH_MIX.code).alias("pitch_group"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("curated")).otherwise(F.lit("quarantine")).alias("ingest_status"),
    )
    overwrite_table(labelled, output_path, ("ingest_status", PITCH_MIX.period))
    both = spark.read.parquet(output_path)
    curated = both.filter(F.col("ingest_status") == "curated").select(*PITCH_COLUMNS, "pitch_group")
    quarantine = both.filter(F.col("ingest_status") == "quarantine").select(*QUARANTINE_COLUMNS)
    return curated, quarantine


def pitch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated pitch table: mapped rows with their labels, written and read back."""
    curated, _ = ingest_pitches(spark, table_path(tables_dir, "pitches"), run_dir(spark, "pitch_ingest"))
    return curated


def import_pitches_csv(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Import job: an export in CSV files becomes the typed pitch table, written and read back.

    Header names are cleaned ('GAME PK' is ``game_pk``) and columns are found by
    name. Descriptions may hold line breaks, so each file is parsed by one task.
    """
    csv_scan(spark, csv_path, PITCH_SCHEMA, multi_line=True).write.mode("overwrite").parquet(output_path)
    return read_pitches(spark, output_path)


def pitch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot be grouped, with the reason."""
    return qx.quarantined(_pitches(spark, tables_dir)).select(*QUARANTINE_COLUMNS)


def pitch_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qx.code_profile(_pitches(spark, tables_dir))


def missing_label_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qx.missing_label_rate(_pitches(spark, tables_dir))


def feed_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qx.duplicate_report(_pitches(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qx.late_arrival_report(_pitches(spark, tables_dir))


def orphan_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qx.orphan_pitches(_pitches(spark, tables_dir), read_table(spark, tables_dir, "games"))


def merge_feed(spark: SparkSession, batch: DataFrame, table: str, merged: str | None = None) -> DataFrame:
    """Upsert one batch of the feed into the curated one-row-per-pitch table and read it back.

    ``merged`` is a folder named after the batch; see ``upsert_by_key``.
    """
    upsert_by_key(spark, batch, table, merged)
    return read_partitioned(spark, table, PITCH_COLUMNS)


def pitch_feed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed merged into a fresh table: one row per pitch, latest delivery."""
    return merge_feed(spark, _pitches(spark, tables_dir), run_dir(spark, "pitch_feed_merge"))


def deduped_season_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season features over the merged feed (one row per pitch) instead of the raw feed.

    Only the columns that the features read go through the merge.
    """
    needed = [*PITCH_KEY, "loaded_at", *fx.source_columns()]
    return fx.season_features(latest_delivery(_pitches(spark, tables_dir).select(*needed)))


def sampled_pooled_mix(
    pitches: DataFrame, abs_error: float = 0.01, confidence: float = 0.99, seed: int = 11
) -> DataFrame:
    """Estimate each period's pooled category shares from a Bernoulli sample of mapped rows.

    Every row draws a level: half of all rows reach level 1, a quarter level 2,
    and so on. One aggregate counts rows by period and level. A period then uses
    the rows from the highest level on that still leaves about n0 rows or more,
    where n0 = 1.2 * (z * 0.5 / abs_error)^2 bounds the normal-approximation error
    of a share at ``confidence`` (the worst case p = 0.5, with 20% margin).
    Periods of fewer than 2 * n0 rows are used whole, so their shares are exact.
    """
    spec = PITCH_MIX
    z = NormalDist().inv_cdf(1.0 - (1.0 - confidence) / 2.0)
    n0 = 1.2 * (z * 0.5 / abs_error) ** 2
    level = F.floor(-F.log2(1 - F.rand(seed))).alias("level")
    counts = fx.mapped_rows(pitches, spec).select(spec.period, spec.code, level).groupBy(spec.period, "level").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(spec.code).isin(*c.codes)).alias(c.suffix) for c in spec.categories],
    )
    # The window runs over a few dozen counts per period.
    total = F.sum("rows").over(Window.partitionBy(spec.period))
    used = counts.withColumn("least", F.floor(F.log2(total / n0))).where("level >= least")
    per_period = used.groupBy(spec.period).agg(F.sum("rows").alias("sampled_rows"), *[F.sum(g).alias(g) for g in spec.suffixes])
    rows = [
        F.struct(F.lit(g).alias("pitch_group"), (F.col(g) / F.col("sampled_rows")).alias("share"))
        for g in spec.suffixes
    ]
    return per_period.select(spec.period, "sampled_rows", F.inline(F.array(*rows))).select(
        spec.period, "pitch_group", "share", "sampled_rows"
    )


def block_sampled_mix(
    spark: SparkSession, pitches_path: str, abs_error: float = 0.01, confidence: float = 0.99, least_files: int = 30, seed: int = 11
) -> DataFrame:
    """Estimate each period's pooled category shares from a random sample of the feed's files.

    Files are read whole and all others not at all, so the sample costs less than the exact answer. Rows
    of one file are alike (the same days, often the same batters), so the error is judged by how much the
    files differ, not by the number of rows. Twice as many files are read until every share is within
    ``abs_error`` at ``confidence``, for each period on ``least_files`` files with rows of it; a period
    with fewer is read whole and exact.
    """
    spec = PITCH_MIX
    z = NormalDist().inv_cdf(1.0 - (1.0 - confidence) / 2.0)
    feed = read_pitches(spark, pitches_path)
    files = sorted(feed.inputFiles())
    random.Random(seed).shuffle(files)

    def counted(rows: DataFrame) -> DataFrame:
        return fx.mapped_rows(rows).groupBy(spec.period, F.input_file_name().alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(spec.code).isin(*c.codes)).alias(c.suffix) for c in spec.categories]
        )

    found, used = None, 0
    if len(files) <= least_files:
        found, used = counted(feed), len(files)
    else:
        shared_dir(spark)
        # One column of all files: which periods there are to estimate.
        periods = {r[0] for r in feed.select(spec.period).distinct().collect()}
    while used < len(files):
        more = files[used : max(least_files, 2 * used)]
        counts = counted(read_pitches(spark, [unquote(f) for f in more])).checkpoint()
        found, used = counts if found is None else found.union(counts), used + len(more)
        total = Window.partitionBy(spec.period)
        off = [(F.col(g) - F.col("rows") * F.sum(g).over(total) / F.sum("rows").over(total)) ** 2 for g in spec.suffixes]
        spread = found.select(spec.period, "rows", *[o.alias(g) for o, g in zip(off, spec.suffixes)]).groupBy(spec.period).agg(
            F.count(F.lit(1)).alias("files"), *[(F.sqrt(F.sum(g)) / F.sum("rows")).alias(g) for g in spec.suffixes]
        )
        left = (1 - used / len(files)) ** 0.5
        good = {r[spec.period] for r in spread.collect() if r.files >= least_files and all(z * left * r[g] <= abs_error for g in spec.suffixes)}
        if good >= periods:
            break
    per_period = found.groupBy(spec.period).agg(F.sum("rows").alias("sampled_rows"), *[F.sum(g).alias(g) for g in spec.suffixes])
    rows = [F.struct(F.lit(g).alias("pitch_group"), (F.col(g) / F.col("sampled_rows")).alias("share")) for g in spec.suffixes]
    return per_period.select(spec.period, "sampled_rows", F.inline(F.array(*rows))).select(spec.period, "pitch_group", "share", "sampled_rows")


def sampled_league_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_sampled_mix(spark, table_path(tables_dir, "pitches"))


def situation_adjusted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batter's mix beside the one expected from the ball-strike counts they were in."""
    return sx.situation_adjusted_mix(_pitches(spark, tables_dir))


PITCH_QUARANTINE_SQL = f"""SELECT batter_id, game_pk, at_bat_number, pitch_number, loaded_at, pitch_type, pitch_name,
  CASE WHEN pitch_type IS NULL THEN 'null_code'
       WHEN regexp_matches(pitch_type, '^\\s*$') THEN 'blank_code'
       ELSE 'unmapped_code' END AS reason
FROM pitches WHERE pitch_type IS NULL OR pitch_type NOT IN ({MAPPED_CODES})"""

PITCH_INGEST_SQL = f"""SELECT *, CASE
  WHEN pitch_type IN ('FF', 'SI', 'FC', 'FA') THEN 'Fastball'
  WHEN pitch_type IN ('SL', 'KC', 'CU', 'ST', 'SV', 'CS', 'SC') THEN 'Breaking Ball'
  WHEN pitch_type IN ('CH', 'FS', 'EP', 'KN', 'FO') THEN 'Off-Speed' END AS pitch_group
FROM pitches WHERE pitch_type IN ({MAPPED_CODES})"""

PITCH_CODE_PROFILE_SQL = f"""SELECT pitch_type, pitch_name, count(*) AS rows,
  count(*) / (SELECT count(*) FROM pitches) AS share,
  {GROUP_CASE} AS pitch_group,
  coalesce(pitch_type IN ({MAPPED_CODES}), false) AS mapped
FROM pitches GROUP BY pitch_type, pitch_name"""

MISSING_LABEL_RATE_SQL = f"""SELECT game_year, count(*) AS total,
  count(*) FILTER (WHERE pitch_name IS NULL) AS null_name,
  count(*) FILTER (WHERE pitch_type IS NULL) AS null_code,
  count(*) FILTER (WHERE pitch_type IS NOT NULL AND pitch_type NOT IN ({MAPPED_CODES})) AS unmapped,
  count(*) FILTER (WHERE pitch_name IS NULL) / count(*) AS null_name_share,
  (count(*) FILTER (WHERE pitch_type IS NULL)
   + count(*) FILTER (WHERE pitch_type IS NOT NULL AND pitch_type NOT IN ({MAPPED_CODES}))) / count(*)
   AS dropped_share
FROM pitches GROUP BY game_year"""

FEED_DUPLICATE_REPORT_SQL = """WITH whole AS (
  SELECT *, count(*) AS copies FROM pitches GROUP BY ALL
), per_key AS (
  SELECT game_year, game_pk, at_bat_number, pitch_number, sum(copies) AS rows, count(*) AS versions,
         count(DISTINCT pitch_type) + max(CAST(pitch_type IS NULL AS INTEGER)) AS codes
  FROM whole GROUP BY game_year, game_pk, at_bat_number, pitch_number
)
SELECT game_year, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS pitches,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE versions > 1) AS redelivered,
       count(*) FILTER (WHERE codes > 1) AS reclassified
FROM per_key GROUP BY game_year"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (
  SELECT game_year,
         CAST(floor(epoch(loaded_at - CAST(game_date AS TIMESTAMP)) / 86400) AS BIGINT) AS days
  FROM pitches
), b AS (
  SELECT game_year, CASE WHEN days < 0 THEN 'before_game' WHEN days <= 1 THEN 'same_or_next_day'
                         WHEN days <= 7 THEN 'within_week' WHEN days <= 30 THEN 'within_month'
                         ELSE 'later' END AS band
  FROM d
)
SELECT game_year, band, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY game_year) AS share
FROM b GROUP BY game_year, band"""

ORPHAN_PITCHES_SQL = """SELECT p.game_pk, p.at_bat_number, p.pitch_number, p.loaded_at,
  CASE WHEN g.game_pk IS NULL THEN 'no_game'
       WHEN p.game_date IS DISTINCT FROM g.game_date THEN 'date_mismatch'
       WHEN p.game_year IS DISTINCT FROM g.game_year THEN 'year_mismatch'
       WHEN p.game_type IS DISTINCT FROM g.game_type THEN 'type_mismatch' END AS reason
FROM pitches p LEFT JOIN games g ON p.game_pk = g.game_pk
WHERE g.game_pk IS NULL OR p.game_date IS DISTINCT FROM g.game_date
   OR p.game_year IS DISTINCT FROM g.game_year OR p.game_type IS DISTINCT FROM g.game_type"""

# Per key, the row with the greatest loaded_at; rows tied on it are ordered by
# their other columns, as the merge orders them.
_TIE_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in PITCH_COLUMNS if c not in ("game_pk", "at_bat_number", "pitch_number", "loaded_at")
)
PITCH_FEED_MERGE_SQL = f"""SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                               ORDER BY loaded_at DESC NULLS LAST, {_TIE_ORDER}) AS _rank
  FROM pitches) WHERE _rank = 1"""

DEDUPED_SEASON_FEATURES_SQL = (
    "WITH merged AS (" + PITCH_FEED_MERGE_SQL + "), " + features_cte("merged") + "\nSELECT * FROM feat"
)

SITUATION_ADJUSTED_MIX_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
      ORDER BY loaded_at DESC, batter_id, game_year, pitch_type NULLS LAST, type NULLS LAST) AS _rank FROM pitches)
  WHERE _rank = 1
), counted AS (
  SELECT batter_id, game_year, {GROUP_CASE} AS g,
    least(3, count(*) FILTER (WHERE type = 'B') OVER before) AS balls,
    least(2, count(*) FILTER (WHERE type = 'S') OVER before) AS strikes
  FROM latest WINDOW before AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), mapped AS (SELECT * FROM counted WHERE g IS NOT NULL
), league AS (
  SELECT game_year, balls, strikes, p.pitch_group, count(*) FILTER (WHERE g = p.pitch_group) / count(*) AS share
  FROM mapped, (VALUES ('fb'), ('bb'), ('os')) p(pitch_group) GROUP BY ALL
)
SELECT m.batter_id, m.game_year, l.pitch_group, count(*) AS pitches,
  count(*) FILTER (WHERE m.g = l.pitch_group) / count(*) AS observed, avg(l.share) AS expected, observed - expected AS difference
FROM mapped m JOIN league l ON m.game_year = l.game_year AND m.balls = l.balls AND m.strikes = l.strikes
GROUP BY m.batter_id, m.game_year, l.pitch_group"""
