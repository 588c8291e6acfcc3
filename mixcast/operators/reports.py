"""Report tables over the season summary, for every batter and report year at once.

The report page shows one batter and year at a time; each table here holds
every (batter, report year), so a lookup is a filter on the stored table and no
query runs per request. Rows are built per summary row with ``inline`` over a
fixed array, which needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.functions.columns import display_name, format_stat, percent_label, prior_period, report_title, scale_to_domain
from mixcast.spec import PITCH_MIX, REPORT_YEARS, MixSpec

# Row labels of the mix reports, per category suffix, in display order.
MIX_LABELS = (("fb", "Fastballs"), ("bb", "Breaking Balls"), ("os", "Off-Speed Pitches"))

# Stat card rows in display order: stat, decimals shown, upper end of the colour
# scale (the scale starts at 0; None means the stat is not scaled).
STAT_CARD = (
    ("at_bats", 0, None),
    ("strikeouts", 0, None),
    ("home_runs", 0, 62.0),
    ("walks", 0, 129.0),
    ("wOBA", 3, 0.4586411),
    ("BABIP", 3, 0.3179572),
    ("ISO", 3, 0.3161004),
)


def report_catalog(summary: DataFrame, years: tuple[int, ...] = REPORT_YEARS, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Every (entity, report year) on offer, and whether the season before has data.

    One aggregate per entity gathers its periods (a handful per entity), then
    each entity row is expanded over the fixed list of report years.
    """
    per_entity = summary.groupBy(spec.entity).agg(
        F.min(spec.name).alias(spec.name),
        F.collect_set(spec.period).alias("_periods"),
    )
    return per_entity.select(
        spec.entity, spec.name, F.explode(F.array(*[F.lit(y) for y in years])).alias("report_year"), "_periods"
    ).select(
        spec.entity,
        spec.name,
        F.col("report_year").cast("int").alias("report_year"),
        F.array_contains("_periods", F.col("report_year") - 1).alias("has_observed"),
    )


def _mix_rows(df: DataFrame, prefix: str, heading: str, title_year: str, spec: MixSpec) -> DataFrame:
    labels = dict(MIX_LABELS)
    rows = [
        F.struct(F.lit(k).alias("ordinal"), F.lit(labels[g]).alias("category"), F.col(f"{prefix}_{g}").alias("share"))
        for k, g in enumerate(spec.suffixes, start=1)
    ]
    report_year = (F.col(spec.period) + 1).alias("report_year")
    title_part = F.col(spec.period) if title_year == "season" else F.col(spec.period) + 1
    base = df.select(
        spec.entity,
        report_year,
        report_title(display_name(spec.name), heading, title_part).alias("title"),
        F.inline(F.array(*rows)),
    )
    return base.select(
        spec.entity,
        F.col("report_year").cast("int"),
        F.col("ordinal").cast("int"),
        "category",
        "share",
        percent_label("share").alias("label"),
        "title",
    )


def observed_mix_report(summary: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The mix faced in season y, as three labelled rows for report year y + 1."""
    return _mix_rows(summary, "pitch_type", "Pitch Mix in", "season", spec)


def projected_mix_report(scored: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The model's forecast made from season y, as three labelled rows for report year y + 1."""
    return _mix_rows(scored, "predicted", "Projected Pitch Mix in", "report_year", spec)


def stat_card_report(summary: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Season y's seven-stat card for report year y + 1: value, formatted text and scale position."""
    rows = []
    for k, (stat, decimals, hi) in enumerate(STAT_CARD, start=1):
        value = F.col(stat).cast("double")
        scaled = scale_to_domain(value, 0.0, hi) if hi is not None else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(k).alias("ordinal"),
                F.lit(stat).alias("stat"),
                value.alias("value"),
                format_stat(value, decimals).alias("formatted"),
                scaled.cast("double").alias("scaled"),
            )
        )
    return summary.select(
        spec.entity,
        (F.col(spec.period) + 1).cast("int").alias("report_year"),
        report_title(display_name(spec.name), "Stats in", F.col(spec.period)).alias("title"),
        F.inline(F.array(*rows)),
    ).select(
        spec.entity,
        "report_year",
        F.col("ordinal").cast("int"),
        "stat",
        "value",
        "formatted",
        "scaled",
        "title",
    )


def carried_names(mapped: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Every name that an entity carries in a period: the index for requests by name."""
    return mapped.select(spec.name, *spec.keys).distinct()


def report_lookup(requests: DataFrame, names: DataFrame, report: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The report rows that each request asks for; ``requests`` has a name and ``year_text``.

    A report for a year shows the period before it. Names match exactly, in any spelling that the entity
    carries in that period, and namesakes give several rows. A request without a match, or whose year is
    no number, gives one row with ``has_data`` false and nulls.
    """
    asked = requests.select(
        spec.name, "year_text", F.col("year_text").try_cast("int").alias("report_year"), prior_period("year_text").alias(spec.period)
    )
    pages = report.drop(spec.name, "report_year").withColumn("has_data", F.lit(True))
    found = names.join(pages, list(spec.keys))
    joined = asked.join(found, [spec.name, spec.period], "left")
    shown = [c for c in report.columns if c not in (spec.name, *spec.keys, "report_year")]
    return joined.select(
        spec.name, "year_text", "report_year", F.coalesce("has_data", F.lit(False)).alias("has_data"), spec.entity, *shown
    )
