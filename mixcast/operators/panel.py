"""Panel operators: pair each period with the next, pick scoring rows, resolve ids.

Everything here runs on the per entity-period tables (one row per batter and
season), which are small next to the event feed; joins are on the full key so
no row fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcast.functions.columns import display_name
from mixcast.spec import LATEST_PERIOD, PITCH_MIX, TEST_PERIOD, TRAIN_PERIOD, MixSpec

SPLITS = ((TRAIN_PERIOD, "train"), (TEST_PERIOD, "test"))


def strip_ws(col):
    """Leading and trailing white space removed (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def _split_column(period: str):
    expr = None
    for p, name in SPLITS:
        expr = F.when(F.col(period) == p, F.lit(name)) if expr is None else expr.when(F.col(period) == p, F.lit(name))
    return expr


def next_shares(features: DataFrame, spec: MixSpec = PITCH_MIX, prefix: str = "response") -> DataFrame:
    """Each entity-period's shares re-keyed to the period before, for joining as labels.

    Joining on (entity, period) after subtracting one pairs t only with t+1;
    a batter who skipped a season gets no pair.
    """
    return features.select(
        spec.entity,
        (F.col(spec.period) - 1).alias(spec.period),
        *[F.col(f"pitch_type_{g}").alias(f"{prefix}_{g}") for g in spec.suffixes],
    )


def with_next_shares(features: DataFrame, spec: MixSpec = PITCH_MIX, prefix: str = "response") -> DataFrame:
    """Each entity-period row with the next period's shares as ``prefix_g``, null when absent.

    ``lead()`` over each entity's periods finds the next row; its shares count
    only when that row is period t+1, so a batter who skipped a season gets
    none. The window runs on the panel (a few rows per entity), so it needs
    one small shuffle by entity and no second scan of the events, which a
    self-join of two differently pruned projections would cost.
    """
    w = Window.partitionBy(spec.entity).orderBy(spec.period)
    nxt = F.lead(
        F.struct(F.col(spec.period).alias("period"), *[F.col(f"pitch_type_{g}").alias(g) for g in spec.suffixes])
    ).over(w)
    with_next = features.withColumn("_next", nxt)
    follows = F.col("_next.period") == F.col(spec.period) + 1
    return with_next.select(
        *features.columns,
        F.coalesce(follows, F.lit(False)).alias("_has_next"),
        *[F.when(follows, F.col(f"_next.{g}")).alias(f"{prefix}_{g}") for g in spec.suffixes],
    )


def next_period_pairs(features: DataFrame, spec: MixSpec = PITCH_MIX, drop_unsupported: bool = True) -> DataFrame:
    """Train and test pairs: season t features with season t+1 shares as responses.

    ``drop_unsupported`` drops pairs whose last category was never seen in t,
    whose rate features are undefined.
    """
    periods = [p for p, _ in SPLITS]
    pairs = with_next_shares(features, spec).filter(F.col("_has_next") & F.col(spec.period).isin(*periods))
    if drop_unsupported:
        pairs = pairs.filter(F.col(f"{spec.suffixes[-1]}_seen") > 0)
    return pairs.select(*features.columns, *[f"response_{g}" for g in spec.suffixes], _split_column(spec.period).alias("split"))


def persistence_backtest(pairs: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """The baseline: season t mix as the forecast of t+1, beside what followed."""
    sq = sum((F.col(f"response_{g}") - F.col(f"pitch_type_{g}")) ** 2 for g in spec.suffixes)
    return pairs.select(
        spec.entity,
        spec.period,
        "split",
        *[F.col(f"pitch_type_{g}").alias(f"predicted_{g}") for g in spec.suffixes],
        *[F.col(f"response_{g}").alias(f"actual_{g}") for g in spec.suffixes],
        sq.alias("sq_error"),
    )


def squared_error(spec: MixSpec = PITCH_MIX, predicted: str = "predicted", actual: str = "actual"):
    return sum((F.col(f"{actual}_{g}") - F.col(f"{predicted}_{g}")) ** 2 for g in spec.suffixes)


def composition_rmse(scored: DataFrame, by: tuple[str, ...] = ("split",), sq_error: str = "sq_error") -> DataFrame:
    """Root of the mean over rows of the squared errors summed across categories.

    The errors are summed as DECIMAL(38, 30): each is rounded once and the sum
    is then exact, so the result does not depend on how rows are partitioned
    or ordered, and two plans over the same rows give the same bits.
    """
    total = F.sum(F.col(sq_error).cast("decimal(38,30)")).cast("double")
    pairs = F.count(F.col(sq_error))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.try_divide(total, pairs.cast("double"))).alias("rmse"),
    )


def choice_confidence(errors: DataFrame, models: tuple[str, ...], redraws: int = 10_000, seed: int = 17, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """How sure the choice between ``models`` is, from their squared errors on the same pairs.

    The pairs are drawn again ``redraws`` times, as many as there are and with replacement, the same ones
    for all models. ``win_share`` is how often a model has the lowest error (the earlier one of equals),
    ``rmse_low`` and ``rmse_high`` are the 5% and 95% points of its error. With 10,000 redraws a win share
    is within 0.013 of its true value 99 times in 100. Without pairs all but ``model`` and ``pairs`` is null.

    Draws are dealt to the pairs by number. The numbered pairs, one small row per batter, are sent to every
    task, so the draws are never shuffled: a redraw is summed up where its draws are made.
    """
    wide = errors.groupBy(*spec.keys).agg(*[F.max(F.when(F.col("model") == m, F.col("sq_error"))).alias(m) for m in models])
    # One row per pair: the panel, not the events.
    numbered = wide.withColumn("_number", F.row_number().over(Window.orderBy(*spec.keys)) - 1).checkpoint()
    pairs = numbered.count()
    draws = numbered.sparkSession.range(pairs * redraws).select(
        F.floor(F.col("id") / max(1, pairs)).alias("_redraw"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, pairs))).alias("_number")
    )
    drawn = draws.join(F.broadcast(numbered), "_number").groupBy("_redraw").agg(*[F.sqrt(F.avg(m)).alias(m) for m in models])
    least = F.least(*models)
    winner = F.coalesce(*[F.when(F.col(m) == least, F.lit(m)) for m in models])
    summary = drawn.withColumn("_winner", winner).agg(*[
        F.struct(
            F.lit(m).alias("model"), F.percentile(m, F.lit(0.05)).alias("rmse_low"), F.percentile(m, F.lit(0.95)).alias("rmse_high"),
            F.avg((F.col("_winner") == m).cast("double")).alias("win_share"),
        ).alias(m)
        for m in models
    ])
    observed = composition_rmse(errors, by=("model",)).select("model", F.col("rmse").alias("test_rmse"))
    return summary.select(F.inline(F.array(*models))).join(observed, "model", "left").select(
        "model", F.lit(pairs).cast("long").alias("pairs"), "test_rmse", "rmse_low", "rmse_high", "win_share"
    )


def with_margins(forecast: DataFrame, held_out: DataFrame, share: float = 0.9, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """One row per forecast and category: the projected share and the range that it should fall in.

    The margin of a category is the smallest number that at least ``share`` of the errors in ``held_out`` do
    not exceed; without such rows, it is null. ``low`` and ``high`` stay between 0 and 1.
    """
    errors = {g: f"abs(response_{g} - predicted_{g})" for g in spec.suffixes}
    found = held_out.agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.expr(f"percentile_disc({share}D) WITHIN GROUP (ORDER BY {e})").alias(g) for g, e in errors.items()],
    ).first()
    rows = [
        F.struct(F.lit(g).alias("pitch_group"), F.col(f"predicted_{g}").alias("projected"), F.lit(found[g]).cast("double").alias("margin"))
        for g in spec.suffixes
    ]
    # With a null margin, greatest and least would fall back to the bound.
    known = F.col("margin").isNotNull()
    return forecast.select(spec.entity, F.inline(F.array(*rows))).select(
        "*",
        F.when(known, F.greatest(F.col("projected") - F.col("margin"), F.lit(0.0))).alias("low"),
        F.when(known, F.least(F.col("projected") + F.col("margin"), F.lit(1.0))).alias("high"),
        F.lit(found.pairs).cast("long").alias("test_pairs"),
    )


def category_error(backtest: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per split and category: RMSE, mean absolute error and bias of the share forecasts."""
    errs = [
        F.struct(F.lit(g).alias("pitch_group"), (F.col(f"actual_{g}") - F.col(f"predicted_{g}")).alias("e"))
        for g in spec.suffixes
    ]
    long = backtest.select("split", F.inline(F.array(*errs)))
    return long.groupBy("split", "pitch_group").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(F.col("e") ** 2)).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg("e").alias("bias"),
    )


def pair_coverage(features: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per feature season: batters, those with no next season, those dropped for no support, pairs."""
    periods = [p for p, _ in SPLITS]
    seen_last = F.col(f"{spec.suffixes[-1]}_seen")
    flagged = with_next_shares(features, spec).filter(F.col(spec.period).isin(*periods))
    return (
        flagged.groupBy(spec.period)
        .agg(
            F.count(F.lit(1)).alias("batters"),
            F.count_if(~F.col("_has_next")).alias("no_next"),
            F.count_if(F.col("_has_next") & (seen_last == 0)).alias("zero_os"),
        )
        .withColumn("paired", F.col("batters") - F.col("no_next") - F.col("zero_os"))
    )


def mix_change(features: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per entity, season t and category: the share in t, in t+1, and the change."""
    joined = with_next_shares(features, spec, "next").filter(F.col("_has_next"))
    rows = [
        F.struct(
            F.lit(g).alias("pitch_group"),
            F.col(f"pitch_type_{g}").alias("share_t"),
            F.col(f"next_{g}").alias("share_next"),
        )
        for g in spec.suffixes
    ]
    return joined.select(spec.entity, spec.period, F.inline(F.array(*rows))).withColumn(
        "change", F.col("share_next") - F.col("share_t")
    )


def scoring_set(
    features: DataFrame, targets: DataFrame, spec: MixSpec = PITCH_MIX, latest: int = LATEST_PERIOD
) -> DataFrame:
    """Every row of the latest period, plus the period-before row of each target lacking one.

    Targets are ids (nulls ignored); non-target entities with a latest row stay.
    """
    target_ids = targets.filter(F.col(spec.entity).isNotNull()).select(spec.entity).distinct().withColumn("_wanted", F.lit(True))
    # One or two rows per entity: its newest is the one to score.
    newest = F.max(spec.period).over(Window.partitionBy(spec.entity))
    rows = features.filter(F.col(spec.period).isin(latest, latest - 1)).withColumn("_newest", newest)
    rows = rows.filter(F.col(spec.period) == F.col("_newest")).join(target_ids, spec.entity, "left")
    fallback = F.col(spec.period) < latest
    return rows.filter(~fallback | F.col("_wanted")).select(*features.columns, fallback.alias("fallback"))


def name_ids(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Per exact name in the feed: how many distinct ids carry it, and the smallest."""
    pairs = pitches.select(spec.name, spec.entity).distinct()
    return pairs.groupBy(spec.name).agg(
        F.count(F.lit(1)).alias("ids"), F.min(spec.entity).alias("only_id")
    )


def resolved_targets(targets: DataFrame, pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Distinct targets with ``resolved_id``: their own id, else the only id that carries their name."""
    names = name_ids(pitches, spec).withColumnRenamed(spec.name, "_name")
    only = F.when(F.col("ids") == 1, F.col("only_id"))
    return (
        targets.select(spec.name, spec.entity).distinct()
        .join(names, strip_ws(spec.name) == F.col("_name"), "left")
        .select(spec.name, spec.entity, F.coalesce(spec.entity, only).alias("resolved_id"))
    )


def targets_missing_latest(
    pitches: DataFrame,
    targets: DataFrame,
    spec: MixSpec = PITCH_MIX,
    latest: int = LATEST_PERIOD,
) -> DataFrame:
    """Distinct targets with no latest-period row, with the season that can stand in.

    One read of the feed gives each entity's names and seasons. They are looked up
    by one text key, the id or the name, whichever the target is matched by.
    """
    mapped, period = F.col(spec.code).isin(*spec.all_codes), F.col(spec.period)
    entities = pitches.groupBy(spec.entity).agg(
        F.collect_set(spec.name).alias("_names"),
        F.max(F.when(mapped & (period < latest), period)).alias("latest_season"),
        F.coalesce(F.max(mapped & (period == latest)), F.lit(False)).alias("_has_latest"),
    ).where(F.col(spec.entity).isNotNull())
    by_id, by_name = F.concat(F.lit("id "), F.col(spec.entity).cast("string")), F.transform("_names", lambda n: F.concat(F.lit("name "), n))
    found = (
        entities.select(F.col(spec.entity).alias("_id"), "latest_season", "_has_latest", F.explode(F.array_append(by_name, by_id)).alias("_key"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_ids"), *[F.min(c).alias(c) for c in ("_id", "latest_season", "_has_latest")])
        .where("_ids = 1")
    )
    return (
        targets.select(spec.name, spec.entity).distinct()
        .withColumn("_key", F.coalesce(by_id, F.concat(F.lit("name "), strip_ws(spec.name))))
        .join(found, "_key", "left")
        .filter(~F.coalesce("_has_latest", F.lit(False)))
        .withColumn("resolved_id", F.coalesce(spec.entity, "_id"))
        .select(
            spec.name,
            spec.entity,
            "resolved_id",
            "latest_season",
            F.when(F.col("resolved_id").isNull(), F.lit("unmatched"))
            .when(F.col("latest_season").isNotNull(), F.lit("fallback"))
            .otherwise(F.lit("no_season"))
            .alias("reason"),
        )
    )


def target_resolution(targets: DataFrame, registry: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Resolve each distinct target to one registry id, with a status and its copy count."""
    t = targets.groupBy(spec.name, spec.entity).agg(F.count(F.lit(1)).alias("copies"))
    known = registry.select(F.col(spec.entity).alias("_id"), F.lit(True).alias("_known"))
    by_name = registry.groupBy(F.col(spec.name).alias("_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(spec.entity).alias("_only")
    )
    joined = (
        t.withColumn("name_key", strip_ws(spec.name))
        .join(known, F.col(spec.entity) == F.col("_id"), "left")
        .join(by_name, F.col("name_key") == F.col("_name"), "left")
    )
    status = (
        F.when(F.col(spec.entity).isNotNull() & F.col("_known").isNotNull(), F.lit("id_ok"))
        .when(F.col(spec.entity).isNotNull(), F.lit("id_unknown"))
        .when(F.col("_n") == 1, F.lit("name_ok"))
        .when(F.col("_n") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("name_unknown"))
    )
    return joined.withColumn("status", status).select(
        spec.name,
        spec.entity,
        "name_key",
        F.when(F.col("status") == "id_ok", F.col(spec.entity))
        .when(F.col("status") == "name_ok", F.col("_only"))
        .alias("resolved_id"),
        "status",
        "copies",
    )


def name_to_id(pitches: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """Every distinct (name, id) in the feed with its rows, years and ambiguity counts."""
    pairs = pitches.groupBy(spec.name, spec.entity).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"),
    )
    # The windows run over one row per distinct (name, id), not over the feed.
    return pairs.withColumn("ids_for_name", F.count(F.lit(1)).over(Window.partitionBy(spec.name))).withColumn(
        "names_for_id", F.count(F.lit(1)).over(Window.partitionBy(spec.entity))
    )


def first_id_for_name(mapped: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    """One id per name: the smallest id among the name's rows in its earliest period."""
    distinct = mapped.select(spec.name, spec.period, spec.entity).distinct()
    return distinct.groupBy(spec.name).agg(
        F.min(F.struct(spec.period, spec.entity))[spec.entity].alias(spec.entity)
    )


def display_names(registry: DataFrame, spec: MixSpec = PITCH_MIX) -> DataFrame:
    return registry.select(spec.entity, spec.name, display_name(spec.name).alias("display_name"))


def team_roster(rosters: DataFrame, team_id=None, season=None, roster_type=None) -> DataFrame:
    """A club's roster for a season and roster type; parameters left out are not filtered."""
    out = rosters
    for column, value in (("team_id", team_id), ("season", season), ("roster_type", roster_type)):
        if value is not None:
            out = out.filter(F.col(column) == value)
    return out.select("person_id", "team_id", "season", "roster_type", "position", "jersey_number", "status")


def roster_stats(
    rosters: DataFrame, summary: DataFrame, season: int, stats_period: int, roster_type: str = "fullRoster",
    spec: MixSpec = PITCH_MIX,
) -> DataFrame:
    """Each club's roster for ``season`` joined to its players' ``stats_period`` summary rows."""
    members = (
        team_roster(rosters, season=season, roster_type=roster_type)
        .select("team_id", F.col("person_id").alias(spec.entity))
        .distinct()
    )
    stats = summary.filter(F.col(spec.period) == stats_period)
    return members.join(stats, spec.entity, "inner").select("team_id", *stats.columns)


def change_by_group_overlap(
    changes: DataFrame, rosters: DataFrame, roster_type: str = "fullRoster", spec: MixSpec = PITCH_MIX
) -> DataFrame:
    """Mean absolute change of the mix by whether an entity's clubs of two periods overlap.

    ``club_change`` is ``stayed`` if the period and the next share a club, ``moved`` if not, and
    ``unknown`` if either has none. A traded player has several clubs in a period: a handful at most.
    """
    clubs = team_roster(rosters, roster_type=roster_type).groupBy(F.col("person_id").alias(spec.entity), F.col("season").alias(spec.period)).agg(
        F.collect_set("team_id").alias("clubs")
    )
    now, after = F.col("clubs"), F.col("next_clubs")
    kind = (
        F.when((F.coalesce(F.size(now), F.lit(0)) < 1) | (F.coalesce(F.size(after), F.lit(0)) < 1), F.lit("unknown"))
        .when(F.arrays_overlap(now, after), F.lit("stayed"))
        .otherwise(F.lit("moved"))
    )
    following = clubs.select(spec.entity, (F.col(spec.period) - 1).alias(spec.period), F.col("clubs").alias("next_clubs"))
    joined = changes.join(clubs, list(spec.keys), "left").join(following, list(spec.keys), "left")
    return joined.groupBy(spec.period, kind.alias("club_change"), "pitch_group").agg(
        F.count(F.lit(1)).alias("batters"), F.avg(F.abs("change")).alias("mean_abs_change")
    )


def target_coverage(targets: DataFrame, features: DataFrame, pitches: DataFrame, spec: MixSpec = PITCH_MIX, latest: int = LATEST_PERIOD) -> DataFrame:
    """For every distinct target: the period its forecast is made from, or the first reason that it has none.

    A target without an id stands for the only entity that carries its name. Reasons: ``unknown_name`` (no
    entity carries it), ``namesake`` (several do), ``no_id`` (only the period before the latest has data,
    and it stands in only for targets given with an id) and ``no_season``.
    """
    carried = name_ids(pitches, spec).select(F.col(spec.name).alias("_name"), "ids", "only_id")
    scored = scoring_set(features, targets, spec, latest).select(F.col(spec.entity).alias("resolved_id"), F.col(spec.period).alias("season"))
    before = features.where(F.col(spec.period) == latest - 1).select(F.col(spec.entity).alias("resolved_id"), F.lit(True).alias("_before"))
    only = F.when(F.col("ids") == 1, F.col("only_id"))
    resolved = (
        targets.select(spec.name, spec.entity).distinct()
        .join(carried, strip_ws(spec.name) == F.col("_name"), "left")
        .withColumn("resolved_id", F.coalesce(spec.entity, only))
    )
    by_name = F.col(spec.entity).isNull()
    reason = (
        F.when(F.col("season").isNotNull(), F.lit(None))
        .when(by_name & F.col("ids").isNull(), F.lit("unknown_name"))
        .when(by_name & (F.col("ids") > 1), F.lit("namesake"))
        .when(F.col("_before"), F.lit("no_id"))
        .otherwise(F.lit("no_season"))
    )
    return resolved.join(scored, "resolved_id", "left").join(before, "resolved_id", "left").select(
        spec.name, spec.entity, "resolved_id", F.col("season").isNotNull().alias("has_forecast"), "season", reason.cast("string").alias("reason")
    )
