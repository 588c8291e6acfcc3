"""Category preset: which event codes form which category, and the measures.

A ``MixSpec`` names the entity, period and code columns and the category map,
so the operators do not hard-wire baseball. ``PITCH_MIX`` is the baseball
preset used throughout: 16 pitch codes grouped into fastballs, breaking balls
and off-speed pitches.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Category:
    label: str  # long label written on event rows, e.g. "Fastball"
    suffix: str  # short name used in column names, e.g. "fb"
    codes: tuple[str, ...]


@dataclass(frozen=True)
class MixSpec:
    entity: str = "batter_id"
    name: str = "player_name"
    period: str = "game_year"
    code: str = "pitch_type"
    categories: tuple[Category, ...] = ()
    # Contact zones of launch_speed_angle, in zone order 1..6.
    zones: tuple[str, ...] = ()
    zone_column: str = "launch_speed_angle"

    @property
    def suffixes(self) -> tuple[str, ...]:
        return tuple(c.suffix for c in self.categories)

    @property
    def all_codes(self) -> tuple[str, ...]:
        return tuple(code for c in self.categories for code in c.codes)

    @property
    def keys(self) -> tuple[str, str]:
        return (self.entity, self.period)


# Pitch-code groups of the baseball preset: label, column suffix, codes.
# Matching is exact and case-sensitive; any other code is unmapped.
PITCH_CATEGORIES = (
    Category("Fastball", "fb", ("FF", "SI", "FC", "FA")),
    Category("Breaking Ball", "bb", ("SL", "KC", "CU", "ST", "SV", "CS", "SC")),
    Category("Off-Speed", "os", ("CH", "FS", "EP", "KN", "FO")),
)

# Names of launch_speed_angle zones 1 to 6, as used in the *_pct_g columns.
CONTACT_ZONES = ("weak", "topped", "under", "flare_burner", "solid", "barrel")

PITCH_MIX = MixSpec(categories=PITCH_CATEGORIES, zones=CONTACT_ZONES)

# Seasons used by the out-of-time evaluation and the forecast.
TRAIN_PERIOD = 2021
TEST_PERIOD = 2022
LATEST_PERIOD = 2023
FORECAST_PERIOD = 2024
REPORT_YEARS = (2022, 2023, 2024)


@dataclass(frozen=True)
class BoostParams:
    """Gradient boosting settings: depth 6, 100 rounds, learning rate 0.1.

    Every round's tree, the first included, is shrunk by the learning rate,
    starting from the training mean. ``checkpoint_every`` rounds the training
    frame is written to the checkpoint folder to keep its lineage short.
    """

    max_depth: int = 6
    rounds: int = 100
    learning_rate: float = 0.1
    seed: int = 7
    checkpoint_every: int = 10
