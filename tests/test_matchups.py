"""Lineups against pitchers, responses to weaknesses, and margins of the forecast."""

import math
import random

import pytest
from mixcast.operators import panel as px
from tests.helpers import assert_same_rows, run_sql, spark_rows


@pytest.mark.parametrize("pairs", [0, 1, 9, 10, 11, 37])
def test_margin_covers_nine_in_ten_errors(spark, pairs):
    rng = random.Random(pairs)
    errors = [[rng.random() for _ in range(3)] for _ in range(pairs)]
    groups = ("fb", "bb", "os")
    schema = ", ".join(f"{side}_{g} double" for side in ("response", "predicted") for g in groups)
    held_out = spark.createDataFrame([(*e, 0.0, 0.0, 0.0) for e in errors], schema)
    forecast = spark.createDataFrame([(1, 0.7, 0.2, 0.1)], "batter_id long, predicted_fb double, predicted_bb double, predicted_os double")
    for i, r in enumerate(sorted(px.with_margins(forecast, held_out).collect(), key=lambda r: groups.index(r.pitch_group))):
        assert r.test_pairs == pairs
        if not pairs:
            assert r.margin is r.low is r.high is None
            continue
        assert r.margin == sorted(e[i] for e in errors)[math.ceil(pairs * 9 / 10) - 1]
        assert (r.low, r.high) == (max(0.0, r.projected - r.margin), min(1.0, r.projected + r.margin))
