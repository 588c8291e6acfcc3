"""Checks on the raw pitch feed: unusable codes, repeats, late rows, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.columns import category_label, category_suffix, is_mapped, safe_ratio
from mixcast.spec import PITCH_MIX, MixSpec

# Columns that identify one pitch; the feed may deliver it more than once.
PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

# Delay bands of late_arrival: (band, lowest delay in whole days, highest or None).
DELAY_BANDS = (
    ("same_or_next_day", 0, 1),
    ("within_week", 2, 7),
    ("within_month", 8, 30),
    ("later", 31, None),
)


def quarantine_reason(code: str = "pitch_type", spec: MixSpec = PITCH_MIX):
    """Why a row cannot be grouped: null_code, blank_code, unmapped_code; null if it can."""
    c = F.col(code)
    return (
        F.when(c.isNull(), F.lit("null_code"))
        .when(c.rlike(r"^\s*$"), F.lit("blank_code"))
        .when(~c.isin(*spec.all_codes), F.lit("unmapped_code"))
    )


def quarantined(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Rows whose code is not one of the mapped codes, with the reason; repeats kept."""
    return (
        pitches.withColumn("reason", quarantine_reason(spec.code, spec))
        .filter(F.col("reason").isNotNull())
        .select(
            spec.entity, *PITCH_KEY, "loaded_at", spec.code, "pitch_name", "reason"
        )
    )


def curated(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Rows with a mapped code, unchanged, plus their category label."""
    return pitches.filter(F.col(spec.code).isin(*spec.all_codes)).withColumn(
        "pitch_group", category_label(spec.code, spec)
    )


def code_profile(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Rows and share of every (code, name) pair, nulls included, with its category."""
    total = pitches.agg(F.count(F.lit(1))).scalar()
    return (
        pitches.groupBy(spec.code, "pitch_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            spec.code,
            "pitch_name",
            "rows",
            safe_ratio("rows", total).alias("share"),
            category_suffix(spec.code, spec).alias("pitch_group"),
            is_mapped(spec.code, spec).alias("mapped"),
        )
    )


def missing_label_rate(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per period: rows lacking a name, a code, or a mapped code, and their shares."""
    code = F.col(spec.code)
    return (
        pitches.groupBy(spec.period)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("pitch_name").isNull()).alias("null_name"),
            F.count_if(code.isNull()).alias("null_code"),
            F.count_if(code.isNotNull() & ~code.isin(*spec.all_codes)).alias("unmapped"),
        )
        .withColumn("null_name_share", safe_ratio("null_name", "total"))
        .withColumn("dropped_share", safe_ratio(F.col("null_code") + F.col("unmapped"), "total"))
    )


def duplicate_report(pitches: DataFrame, period: str = "game_year", key: tuple[str, ...] = PITCH_KEY) -> DataFrame:
    """Per period: rows, distinct pitches, exact repeats, re-deliveries and reclassified codes.

    Exact copies are counted first, grouped by a digest of the whole row, so
    only narrow rows are shuffled, and copies collapse inside each scan task
    before that. "More than one code" is decided
    from the smallest and largest code plus a null flag, which also combine
    before the shuffle (no distinct count).
    """
    digest = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in pitches.columns])), 256)
    narrow = pitches.select(period, *key, "pitch_type", digest.alias("_row"))
    whole_rows = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("copies"))
    code = F.col("pitch_type")
    per_key = (
        whole_rows.select(period, *key, "copies", "pitch_type")
        .groupBy(period, *key)
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min(code).alias("_lo"),
            F.max(code).alias("_hi"),
            F.max(code.isNull()).alias("_has_null"),
        )
    )
    # Two codes differ, or a null sits beside a code (null counts as a value).
    several_codes = (F.col("_lo") < F.col("_hi")) | (F.col("_has_null") & F.col("_lo").isNotNull())
    return per_key.groupBy(period).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("pitches"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).alias("redelivered"),
        F.count_if(several_codes).alias("reclassified"),
    )


def delay_days(loaded_at: str = "loaded_at", event_date: str = "game_date"):
    """Whole days from the event date (midnight) to delivery, rounded down.

    ``loaded_at`` has no time zone, so its calendar date is taken as is; the
    floor of (loaded_at - midnight of event_date) in days equals the day
    difference of the two dates.
    """
    return F.datediff(F.to_date(F.col(loaded_at)), F.col(event_date))


def delay_band(days):
    expr = F.when(days < 0, F.lit("before_game"))
    for band, lo, hi in DELAY_BANDS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        expr = expr.when(cond, F.lit(band))
    return expr


def late_arrival_report(pitches: DataFrame, period: str = "game_year") -> DataFrame:
    """Per period and delay band: rows and their share of the period's rows."""
    banded = pitches.select(period, delay_band(delay_days()).alias("band"))
    counted = banded.groupBy(period, "band").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated result: at most five rows per period.
    per_period = Window.partitionBy(period)
    return counted.withColumn("share", safe_ratio("rows", F.sum("rows").over(per_period)))


def orphan_pitches(pitches: DataFrame, games: DataFrame) -> DataFrame:
    """Pitches whose game is unknown or disagrees with the game record; first failed check."""
    g = games.select(
        F.col("game_pk"),
        F.lit(True).alias("_known"),
        F.col("game_date").alias("_date"),
        F.col("game_year").alias("_year"),
        F.col("game_type").alias("_type"),
    )
    joined = pitches.select(*PITCH_KEY, "loaded_at", "game_date", "game_year", "game_type").join(
        g, "game_pk", "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_game"))
        .when(~F.col("game_date").eqNullSafe(F.col("_date")), F.lit("date_mismatch"))
        .when(~F.col("game_year").eqNullSafe(F.col("_year")), F.lit("year_mismatch"))
        .when(~F.col("game_type").eqNullSafe(F.col("_type")), F.lit("type_mismatch"))
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*PITCH_KEY, "loaded_at", "reason")
    )
