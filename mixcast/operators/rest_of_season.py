"""The mix for the rest of a season, from what has been seen of it and the season before.

A batter's shares so far are drawn towards the mix of the season before, and that one towards the mix of
all batters: the fewer pitches were seen, the further. How far is learned from the last full season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.functions.columns import safe_ratio
from mixcast.operators.features import mapped_rows
from mixcast.spec import PITCH_MIX, MixSpec

# Pitches that the season before counts for at most, and that all batters' mix counts for within it.
PRIOR_PITCHES = (25, 50, 100, 200, 400, 800, 1600, 3200)
LEAGUE_PITCHES = (25, 100, 400, 1600)
# Used where no earlier season can tell.
DEFAULT_PITCHES = (400, 100)


def monthly_counts(pitches: DataFrame, spec: MixSpec = PITCH_MIX, date: str = "game_date") -> DataFrame:
    """Mapped pitches of every group by entity, period and calendar month; rows without a date are left out."""
    groups = [F.count_if(F.col(spec.code).isin(*c.codes)).alias(c.suffix) for c in spec.categories]
    dated = mapped_rows(pitches, spec).where(F.col(date).isNotNull())
    return dated.groupBy(*spec.keys, F.month(date).alias("month")).agg(*groups)


def season_so_far(counts: DataFrame, period: int, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per entity and month of a period: pitches up to that month and after it, and those of the period before.

    ``so_far``, ``left``, ``before`` and ``league`` hold the counts by group; the last are those of all
    entities in the period before. Months without any pitch have no rows.
    """
    now = counts.where(F.col(spec.period) == period)
    # At most twelve numbers.
    months = sorted(r.month for r in now.select("month").distinct().collect())
    turns = now.withColumn("_at", F.explode(F.lit(months).cast("array<int>")))
    seen = F.col("month") <= F.col("_at")

    def total(rows: Column | None, prefix: str) -> list[Column]:
        return [F.sum(F.col(g) if rows is None else F.when(rows, F.col(g)).otherwise(0)).alias(f"{prefix}_{g}") for g in spec.suffixes]

    panel = turns.groupBy(spec.entity, F.col("_at").alias("month")).agg(*total(seen, "so_far"), *total(~seen, "left"))
    earlier = counts.where(F.col(spec.period) == period - 1)
    league = earlier.agg(*total(None, "league")).first()
    before = earlier.groupBy(spec.entity).agg(*total(None, "before"))
    joined = panel.where(_sum("so_far", spec) > 0).join(before, spec.entity, "left").fillna(0, [f"before_{g}" for g in spec.suffixes])
    return joined.withColumns({f"league_{g}": F.lit(league[f"league_{g}"] or 0) for g in spec.suffixes})


def _sum(prefix: str, spec: MixSpec) -> Column:
    return sum(F.col(f"{prefix}_{g}") for g in spec.suffixes)


def predicted_share(group: str, prior: Column, league: Column, spec: MixSpec = PITCH_MIX) -> Column:
    """The share of a group in the rest of the season; the shares of all groups sum to 1."""
    so_far = F.col(f"so_far_{group}")
    everyone = F.coalesce(safe_ratio(F.col(f"league_{group}"), _sum("league", spec)), so_far / _sum("so_far", spec))
    before = (F.col(f"before_{group}") + league * everyone) / (_sum("before", spec) + league)
    return (so_far + prior * before) / (_sum("so_far", spec) + prior)


def fitted_pitches(panel: DataFrame, spec: MixSpec = PITCH_MIX) -> tuple[int, int]:
    """The pair of pitch numbers, of those above, that would have forecast a past season best."""
    choices = F.array(*[F.struct(F.lit(p).alias("prior"), F.lit(n).alias("everyone")) for p in PRIOR_PITCHES for n in LEAGUE_PITCHES])
    left = _sum("left", spec)
    error = sum((predicted_share(g, F.col("prior"), F.col("everyone"), spec) - F.col(f"left_{g}") / left) ** 2 for g in spec.suffixes)
    tried = panel.where(left > 0).select("*", F.inline(choices))
    best = tried.groupBy("prior", "everyone").agg(F.sum(left * error).alias("error")).orderBy("error", "prior", "everyone").first()
    return (best.prior, best.everyone) if best else DEFAULT_PITCHES


def rest_of_season(counts: DataFrame, period: int, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Each entity's forecast for the rest of ``period`` after every month, beside what was seen and what came.

    A forecast uses earlier periods and the months up to its own only.
    """
    prior, league = fitted_pitches(season_so_far(counts, period - 1, spec), spec)
    so_far, left = _sum("so_far", spec), _sum("left", spec)
    return season_so_far(counts, period, spec).select(
        spec.entity, "month",
        so_far.alias("pitches_so_far"), *[(F.col(f"so_far_{g}") / so_far).alias(f"so_far_{g}") for g in spec.suffixes],
        *[predicted_share(g, F.lit(prior), F.lit(league), spec).alias(f"predicted_{g}") for g in spec.suffixes],
        left.alias("pitches_left"), *[safe_ratio(F.col(f"left_{g}"), left).alias(f"actual_{g}") for g in spec.suffixes],
    )
