"""Decompositions recover the parts of made-up series with gaps."""

import numpy as np
import pandas as pd
import pytest

from gridlens.operators.decompose import local_regression, multi_seasonal_decompose, smooth_decompose


def made_up(n: int, period: int, year: int | None = None) -> pd.DataFrame:
    """A slope and one or two seasons, with single missing rows and a longer gap."""
    pos = np.arange(n)
    frame = pd.DataFrame({"country": "AT", "pos": pos, "true_trend": 1000 + pos * 200 / n})
    frame["true_season"] = 100 * np.sin(2 * np.pi * pos / period)
    frame["true_year"] = 50 * np.cos(2 * np.pi * pos / year) if year else 0.0
    frame["load"] = frame.true_trend + frame.true_season + frame.true_year
    frame.loc[(pos % 997 == 5) | ((pos > n // 3) & (pos < n // 3 + period // 3)), "load"] = np.nan
    return frame


def to_spark(spark, frame):
    return spark.createDataFrame(frame.astype(object).where(frame.notna(), None),
                                 ", ".join(f"{c} {'string' if c == 'country' else 'long' if c == 'pos' else 'double'}" for c in frame))


def test_local_regression_matches_weighted_least_squares(spark):
    frame = made_up(120, 24)
    out = local_regression(to_spark(spark, frame), ["country"], "pos", "load", 10, "fit", block_rows=32).toPandas()
    assert len(out) == 120
    out = out.set_index("pos").sort_index()
    for at in (0, 3, 31, 60, 119):
        near = frame[(abs(frame.pos - at) < 10) & frame.load.notna()]
        weight = np.sqrt(1 - ((near.pos - at) / 10) ** 2)
        assert out.fit[at] == pytest.approx(np.polyfit(near.pos - at, near.load, 1, w=weight)[1], rel=1e-8)


@pytest.mark.parametrize("cycles", [1, 12])
def test_smoothing_recovers_trend_and_season(spark, cycles):
    frame = made_up(cycles * 96 + 10, 96)
    out = smooth_decompose(to_spark(spark, frame), ["country"], "pos", "load", 96, block_rows=256).toPandas()
    if cycles == 1:  # too short to tell slope from season, but the level stays in the trend
        assert out.season.abs().max() < 200
        return
    assert len(out) == len(frame) and out.trend.notna().all() and out.season.notna().all()
    assert (out.trend - out.true_trend).abs().max() < 10
    assert (out.season - out.true_season).abs().max() < 10


def test_several_seasons_over_three_long_cycles_with_gaps(spark):
    frame = made_up(3 * 4800, 96, 4800)
    out = multi_seasonal_decompose(to_spark(spark, frame), ["country"], "pos", "load", [96, 4800, 48_000]).toPandas()
    assert out.trend.notna().all() and out.season_48000.isna().all()
    assert (out.season_96 - out.true_season).abs().max() < 5
    assert (out.season_4800 - out.true_year).abs().max() < 10
    assert (out.trend - out.true_trend).abs().max() < 15
    assert out.remainder.isna().sum() == frame.load.isna().sum()
