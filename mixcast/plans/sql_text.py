"""SQL fragments shared by the check SQL of the queries (DuckDB dialect).

They restate the feature rules in plain SQL: mapped codes only, one row per
(batter_id, game_year), ratios as counts over NULLIF(denominator, 0).
"""

from mixcast.spec import CONTACT_ZONES, PITCH_CATEGORIES

GROUP_CASE = "CASE " + " ".join(
    f"WHEN pitch_type IN ({', '.join(repr(c) for c in cat.codes)}) THEN '{cat.suffix}'"
    for cat in PITCH_CATEGORIES
) + " END"

MAPPED_CODES = ", ".join(repr(c) for cat in PITCH_CATEGORIES for c in cat.codes)
SUFFIXES = [cat.suffix for cat in PITCH_CATEGORIES]


def totals_select() -> str:
    parts = ["count(*) AS pitches", "count(events) AS at_bats"]
    for g in SUFFIXES:
        parts += [
            f"count(*) FILTER (WHERE g = '{g}') AS {g}_seen",
            f"count(*) FILTER (WHERE g = '{g}' AND type = 'S') AS {g}_strikes",
            f"count(*) FILTER (WHERE g = '{g}' AND type = 'X') AS {g}_in_play",
            f"coalesce(sum(woba_value) FILTER (WHERE g = '{g}'), 0) AS {g}_woba_sum",
            f"coalesce(sum(babip_value) FILTER (WHERE g = '{g}'), 0) AS {g}_babip_sum",
        ]
        for z in range(1, 7):
            parts.append(f"count(*) FILTER (WHERE g = '{g}' AND launch_speed_angle = {z}) AS {g}_zone{z}")
    parts += [
        "count(*) FILTER (WHERE events = 'strikeout') AS strikeouts",
        "count(*) FILTER (WHERE events = 'home_run') AS home_runs",
        "count(*) FILTER (WHERE events = 'walk') AS walks",
        "coalesce(sum(woba_value), 0) AS woba_total",
        "coalesce(sum(babip_value), 0) AS babip_total",
        "coalesce(sum(iso_value), 0) AS iso_total",
    ]
    return ",\n    ".join(parts)


def feature_select(legacy_barrel: bool = False) -> str:
    cols = ["batter_id", "player_name", "game_year", "pitches", "at_bats"]
    cols += [f"{g}_seen" for g in SUFFIXES]
    cols += [f"{g}_seen / pitches AS pitch_type_{g}" for g in SUFFIXES]
    cols += [f"{g}_strikes / NULLIF({g}_seen, 0) AS strike_rate_{g}" for g in SUFFIXES]
    cols += [f"{g}_in_play / NULLIF({g}_seen, 0) AS contact_rate_{g}" for g in SUFFIXES]
    cols += [f"{g}_woba_sum / NULLIF({g}_seen, 0) AS avg_woba_{g}" for g in SUFFIXES]
    cols += [f"{g}_babip_sum / NULLIF({g}_seen, 0) AS avg_babip_{g}" for g in SUFFIXES]
    for z, name in enumerate(CONTACT_ZONES, start=1):
        for g in SUFFIXES:
            zone = 5 if (legacy_barrel and g == "os" and z == 6) else z
            cols.append(f"{g}_zone{zone} / NULLIF({g}_seen, 0) AS {name}_pct_{g}")
    return ",\n    ".join(cols)


def totals_cte(source: str = "pitches") -> str:
    """CTE ``tot``: additive totals per batter-season over mapped rows of ``source``."""
    return f"""mapped AS (
  SELECT *, {GROUP_CASE} AS g FROM {source} WHERE pitch_type IN ({MAPPED_CODES})
), tot AS (
  SELECT batter_id, game_year, min(player_name) AS player_name,
    {totals_select()}
  FROM mapped GROUP BY batter_id, game_year
)"""


def features_cte(source: str = "pitches", legacy_barrel: bool = False) -> str:
    """CTEs ending in ``feat``: the season feature table over ``source``."""
    return totals_cte(source) + f""", feat AS (
  SELECT {feature_select(legacy_barrel)}
  FROM tot
)"""


SUMMARY_SELECT = """batter_id, player_name, game_year, pitches, at_bats, fb_seen, bb_seen, os_seen,
    fb_seen / pitches AS pitch_type_fb, bb_seen / pitches AS pitch_type_bb, os_seen / pitches AS pitch_type_os,
    strikeouts, home_runs, walks,
    woba_total / NULLIF(at_bats, 0) AS wOBA, babip_total / NULLIF(at_bats, 0) AS BABIP,
    iso_total / NULLIF(at_bats, 0) AS ISO"""


def summary_cte(source: str = "pitches") -> str:
    """CTEs ending in ``summ``: the season summary over ``source``."""
    return totals_cte(source) + f""", summ AS (
  SELECT {SUMMARY_SELECT} FROM tot
)"""


def pairs_cte(drop_zero_os: bool = True) -> str:
    """CTE ``pairs`` over ``feat``: season t features beside season t+1 shares."""
    guard = "AND a.os_seen > 0" if drop_zero_os else ""
    return f""", pairs AS (
  SELECT a.*, b.pitch_type_fb AS response_fb, b.pitch_type_bb AS response_bb,
         b.pitch_type_os AS response_os,
         CASE a.game_year WHEN 2021 THEN 'train' WHEN 2022 THEN 'test' END AS split
  FROM feat a JOIN feat b ON a.batter_id = b.batter_id AND b.game_year = a.game_year + 1
  WHERE a.game_year IN (2021, 2022) {guard}
)"""
