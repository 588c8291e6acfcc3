"""Season features: roll pitch events up to one row per entity and period.

Every measure is built from *additive* totals (counts and sums), computed in
one aggregate over the mapped rows. Additive totals are what partial
(map-side) aggregation combines, so a hot entity holding a large share of all
rows is reduced inside each scan task before the shuffle, and the same totals
can be maintained incrementally by the streaming job. Ratios are derived from
the totals afterwards, on one row per entity and period.

The aggregate runs in two levels: first by (entity, period, name), which keeps
every aggregation buffer numeric so Spark uses its hash aggregate with
whole-stage codegen, then by (entity, period) over that already tiny result to
add the counts up and pick one name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.functions.columns import category_label, is_mapped, safe_ratio
from mixcast.spec import PITCH_MIX, MixSpec

# Plate-appearance results counted in the season summary.
OUTCOME_EVENTS = (("strikeouts", "strikeout"), ("home_runs", "home_run"), ("walks", "walk"))
# Outcome value columns summed in the season summary, with their output names.
OUTCOME_VALUES = (("wOBA", "woba_value"), ("BABIP", "babip_value"), ("ISO", "iso_value"))


def label_groups(pitches: DataFrame, spec: MixSpec = PITCH_MIX, column: str = "pitch_group") -> DataFrame:
    """Every input row with its category label ('Fastball', ...) or null when unmapped."""
    return pitches.withColumn(column, category_label(spec.code, spec))


def mapped_rows(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Rows whose code is one of the mapped codes (exact match); all others are dropped."""
    return pitches.filter(F.col(spec.code).isin(*spec.all_codes))


def _total_columns(spec: MixSpec) -> list[tuple[str, Column]]:
    """(name, expression) of every additive total, evaluated per pitch row."""
    code = F.col(spec.code)
    pitch_type = F.col("type")
    zone = F.col(spec.zone_column)
    out: list[tuple[str, Column]] = [
        ("pitches", F.count(F.lit(1))),
        ("at_bats", F.count("events")),
    ]
    for cat in spec.categories:
        g = cat.suffix
        in_g = code.isin(*cat.codes)
        out += [
            (f"{g}_seen", F.count_if(in_g)),
            (f"{g}_strikes", F.count_if(in_g & (pitch_type == "S"))),
            (f"{g}_in_play", F.count_if(in_g & (pitch_type == "X"))),
            (f"{g}_woba_sum", F.sum(F.when(in_g, F.col("woba_value")))),
            (f"{g}_babip_sum", F.sum(F.when(in_g, F.col("babip_value")))),
        ]
        for z in range(1, len(spec.zones) + 1):
            out.append((f"{g}_zone{z}", F.count_if(in_g & (zone == z))))
    for name, value in OUTCOME_EVENTS:
        out.append((name, F.count_if(F.col("events") == value)))
    for name, column in OUTCOME_VALUES:
        out.append((f"{name}_sum", F.sum(F.col(column))))
    return out


def source_columns(spec: MixSpec = PITCH_MIX) -> list[str]:
    """The columns of the feed that the totals are computed from."""
    values = [column for _, column in OUTCOME_VALUES]
    return [spec.entity, spec.name, spec.period, spec.code, "type", "events", spec.zone_column, *values]


def total_names(spec: MixSpec = PITCH_MIX) -> list[str]:
    return [name for name, _ in _total_columns(spec)]


def _is_count(name: str) -> bool:
    return not name.endswith("_sum")


def totals_aggregations(spec: MixSpec = PITCH_MIX) -> list[Column]:
    """One-level aggregations of every total plus one name; used by the streaming job."""
    return [F.min(spec.name).alias(spec.name)] + [expr.alias(name) for name, expr in _total_columns(spec)]


def season_totals(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Additive totals per (entity, period) over mapped rows; see the module docstring."""
    keys = [spec.entity, spec.period]
    per_name = (
        mapped_rows(pitches, spec)
        .groupBy(*keys, spec.name)
        .agg(*[expr.alias(name) for name, expr in _total_columns(spec)])
    )
    # Sums of values stay null when every value was null; counts are never null.
    # Shuffling the small per-name rows by entity alone satisfies this
    # aggregate and any later window over an entity's periods.
    return per_name.repartition(spec.entity).groupBy(*keys).agg(
        F.min(spec.name).alias(spec.name),
        *[F.sum(name).alias(name) for name in total_names(spec)],
    )


def _ratio_columns(spec: MixSpec, legacy_barrel: bool) -> list[Column]:
    cols: list[Column] = []
    seen = {g: F.col(f"{g}_seen") for g in spec.suffixes}
    for g in spec.suffixes:
        cols.append(safe_ratio(seen[g], "pitches").alias(f"pitch_type_{g}"))
    for measure, total in (("strike_rate", "strikes"), ("contact_rate", "in_play")):
        for g in spec.suffixes:
            cols.append(safe_ratio(f"{g}_{total}", seen[g]).alias(f"{measure}_{g}"))
    for measure, total in (("avg_woba", "woba_sum"), ("avg_babip", "babip_sum")):
        for g in spec.suffixes:
            summed = F.coalesce(F.col(f"{g}_{total}"), F.lit(0.0))
            cols.append(safe_ratio(summed, seen[g]).alias(f"{measure}_{g}"))
    last = spec.suffixes[-1]
    for z, zone_name in enumerate(spec.zones, start=1):
        for g in spec.suffixes:
            zone = z
            # The legacy table counted the last group's barrels in the solid zone.
            if legacy_barrel and g == last and z == len(spec.zones):
                zone = z - 1
            cols.append(safe_ratio(f"{g}_zone{zone}", seen[g]).alias(f"{zone_name}_pct_{g}"))
    return cols


def feature_columns(spec: MixSpec = PITCH_MIX) -> list[str]:
    """Names of the feature table columns after the keys, in table order."""
    names = ["pitches", "at_bats"] + [f"{g}_seen" for g in spec.suffixes]
    names += predictor_ratio_columns(spec)
    return names


def predictor_ratio_columns(spec: MixSpec = PITCH_MIX) -> list[str]:
    """The ratio columns, from pitch_type_fb to barrel_pct_os, in table order."""
    measures = ["pitch_type", "strike_rate", "contact_rate", "avg_woba", "avg_babip"]
    measures += [f"{z}_pct" for z in spec.zones]
    return [f"{m}_{g}" for m in measures for g in spec.suffixes]


def predictor_columns(spec: MixSpec = PITCH_MIX) -> list[str]:
    """The model's predictors in fixed order: pitches, at_bats, then every ratio column."""
    return ["pitches", "at_bats"] + predictor_ratio_columns(spec)


def features_from_totals(totals: DataFrame, spec: MixSpec = PITCH_MIX, legacy_barrel: bool = False) -> DataFrame:
    """The season feature table (keys, name, counts, ratios) from season totals."""
    return totals.select(
        spec.entity,
        spec.name,
        spec.period,
        "pitches",
        "at_bats",
        *[f"{g}_seen" for g in spec.suffixes],
        *_ratio_columns(spec, legacy_barrel),
    )


def summary_from_totals(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The season summary: exposure, mix, outcome counts and rates over at-bats."""
    return totals.select(*_summary_columns(spec))


def summary_with_predictors(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The season summary followed by the predictors that it lacks, from one read of the totals."""
    return totals.select(*_summary_columns(spec), *_ratio_columns(spec, False)[len(spec.suffixes) :])


def _summary_columns(spec: MixSpec) -> list:
    return [
        spec.entity,
        spec.name,
        spec.period,
        "pitches",
        "at_bats",
        *[f"{g}_seen" for g in spec.suffixes],
        *[safe_ratio(f"{g}_seen", "pitches").alias(f"pitch_type_{g}") for g in spec.suffixes],
        *[name for name, _ in OUTCOME_EVENTS],
        *[
            safe_ratio(F.coalesce(F.col(f"{name}_sum"), F.lit(0.0)), "at_bats").alias(name)
            for name, _ in OUTCOME_VALUES
        ],
    ]


def season_features(pitches: DataFrame, spec: MixSpec = PITCH_MIX, legacy_barrel: bool = False) -> DataFrame:
    """Per (entity, period) feature table over mapped rows."""
    return features_from_totals(season_totals(pitches, spec), spec, legacy_barrel)


def season_summary(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per (entity, period) summary over mapped rows."""
    return summary_from_totals(season_totals(pitches, spec), spec)


def category_shares(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Counts and category shares per (entity, period)."""
    return totals.select(
        spec.entity,
        spec.period,
        "pitches",
        "at_bats",
        *[f"{g}_seen" for g in spec.suffixes],
        *[safe_ratio(f"{g}_seen", "pitches").alias(f"pitch_type_{g}") for g in spec.suffixes],
    )


def _per_group(totals: DataFrame, spec: MixSpec, fields: dict[str, str], group_col: str = "pitch_group") -> DataFrame:
    """One row per (entity, period, group) with at least one pitch in the group.

    ``fields`` maps output names to total-name templates with ``{g}`` for the suffix.
    """
    structs = [
        F.struct(F.lit(g).alias(group_col), *[F.col(t.format(g=g)).alias(n) for n, t in fields.items()])
        for g in spec.suffixes
    ]
    return (
        totals.select(spec.entity, spec.period, F.inline(F.array(*structs)))
        .filter(F.col("seen") > 0)
    )


def strike_contact_rates(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per group: pitches seen, strikes, balls in play and the two rates."""
    long = _per_group(totals, spec, {"seen": "{g}_seen", "strikes": "{g}_strikes", "in_play": "{g}_in_play"})
    return long.select(
        spec.entity,
        spec.period,
        "pitch_group",
        "seen",
        "strikes",
        "in_play",
        safe_ratio("strikes", "seen").alias("strike_rate"),
        safe_ratio("in_play", "seen").alias("contact_rate"),
    )


def value_per_pitch(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per group: summed wOBA and BABIP value and their value per pitch seen."""
    long = _per_group(totals, spec, {"seen": "{g}_seen", "woba_sum": "{g}_woba_sum", "babip_sum": "{g}_babip_sum"})
    woba = F.coalesce(F.col("woba_sum"), F.lit(0.0))
    babip = F.coalesce(F.col("babip_sum"), F.lit(0.0))
    return long.select(
        spec.entity,
        spec.period,
        "pitch_group",
        "seen",
        woba.alias("woba_sum"),
        babip.alias("babip_sum"),
        safe_ratio(woba, "seen").alias("avg_woba"),
        safe_ratio(babip, "seen").alias("avg_babip"),
    )


def contact_quality_rates(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per group and contact zone 1..6: rows in the zone over all pitches of the group."""
    fields = {"seen": "{g}_seen"}
    fields.update({f"z{z}": f"{{g}}_zone{z}" for z in range(1, len(spec.zones) + 1)})
    long = _per_group(totals, spec, fields)
    zones = [
        F.struct(F.lit(z).alias("zone"), F.col(f"z{z}").alias("zone_rows"))
        for z in range(1, len(spec.zones) + 1)
    ]
    return long.select(
        spec.entity, spec.period, "pitch_group", "seen", F.inline(F.array(*zones))
    ).select(
        spec.entity,
        spec.period,
        "pitch_group",
        "zone",
        "zone_rows",
        "seen",
        safe_ratio("zone_rows", "seen").alias("zone_pct"),
    )


def outcome_rates(totals: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Plate-appearance outcome counts and rates over at-bats."""
    return summary_from_totals(totals, spec).select(
        spec.entity,
        spec.period,
        "at_bats",
        *[name for name, _ in OUTCOME_EVENTS],
        *[name for name, _ in OUTCOME_VALUES],
    )


def population_mix(features: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Mean share per period and category with every entity weighted equally."""
    per_period = features.groupBy(spec.period).agg(
        F.count(F.lit(1)).alias("batters"),
        *[F.avg(f"pitch_type_{g}").alias(g) for g in spec.suffixes],
    )
    rows = [F.struct(F.lit(g).alias("pitch_group"), F.col(g).alias("share")) for g in spec.suffixes]
    return per_period.select(spec.period, "batters", F.inline(F.array(*rows))).select(
        spec.period, "pitch_group", "batters", "share"
    )
