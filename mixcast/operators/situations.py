"""How much of a mix comes from the ball-strike counts a batter was in.

Pitchers throw other pitches when behind in the count. The mix expected of an entity is the one that all
entities saw at the same counts, weighted by how often it was at each; the difference is its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.columns import category_suffix, safe_ratio
from mixcast.operators.merge import latest_delivery
from mixcast.operators.quality import PITCH_KEY
from mixcast.spec import PITCH_MIX, MixSpec

MOST_BALLS, MOST_STRIKES = 3, 2


def with_count_before(pitches: DataFrame) -> DataFrame:
    """Every pitch, latest delivery only, with the ``balls`` and ``strikes`` before it.

    They are counted from the earlier pitches of the plate appearance; two-strike fouls leave the count
    at two. Of deliveries at the same time, the smallest by batter, season, code and type counts, missing
    values last.
    """
    # The merge orders rows by these columns in turn, nulls first.
    ordered = pitches.select(
        *PITCH_KEY, "batter_id", "game_year", F.col("pitch_type").isNull().alias("_no_code"), "pitch_type",
        F.col("type").isNull().alias("_no_type"), "type", "loaded_at",
    )
    earlier = Window.partitionBy("game_pk", "at_bat_number").orderBy("pitch_number").rowsBetween(Window.unboundedPreceding, -1)
    return latest_delivery(ordered).select(
        "batter_id", "game_year", "pitch_type",
        F.least(F.count_if(F.col("type") == "B").over(earlier), F.lit(MOST_BALLS)).alias("balls"),
        F.least(F.count_if(F.col("type") == "S").over(earlier), F.lit(MOST_STRIKES)).alias("strikes"),
    )


def situation_adjusted_mix(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per entity, period and category: the observed share, the expected one, and their difference.

    Pitches are counted per entity and count first, at most twelve rows an entity and period, and
    everything else is computed from these.
    """
    grouped = with_count_before(pitches).withColumn("group", category_suffix(spec.code, spec)).where("group IS NOT NULL")
    counts = grouped.groupBy(*spec.keys, "balls", "strikes").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("group") == g).alias(g) for g in spec.suffixes]
    )
    everyone = Window.partitionBy(spec.period, "balls", "strikes")
    shares = [safe_ratio(F.sum(g).over(everyone), F.sum("n").over(everyone)).alias(f"all_{g}") for g in spec.suffixes]
    totals = counts.select("*", *shares).groupBy(*spec.keys).agg(
        F.sum("n").alias("pitches"), *[F.sum(g).alias(g) for g in spec.suffixes],
        *[F.sum(F.col("n") * F.col(f"all_{g}")).alias(f"all_{g}") for g in spec.suffixes],
    )
    rows = [
        F.struct(F.lit(g).alias("pitch_group"), safe_ratio(g, "pitches").alias("observed"), safe_ratio(f"all_{g}", "pitches").alias("expected"))
        for g in spec.suffixes
    ]
    long = totals.select(*spec.keys, "pitches", F.inline(F.array(*rows)))
    return long.select(
        *spec.keys, "pitch_group", "pitches", "observed", "expected", (F.col("observed") - F.col("expected")).alias("difference")
    )
