"""Hand-worked cases for the panel operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions.calendar import add_calendar, day_or_night, degree_flags, parse_utc_text
from gridlens.functions.numeric import round_half_even
from gridlens.operators.decompose import centred_trend
from gridlens.operators.features import difference, ewm_means, lag_features
from gridlens.operators.gaps import find_gaps, label_gap_rows
from gridlens.operators.reshape import trim_to_common_start, unpivot_measures
from gridlens.operators.resample import downsample_mean, forward_fill, interpolate_linear, upsample
from gridlens.operators.sequence import neighbours, positions, running_total
from gridlens.operators.wavelet import dwt_level
from tests.helpers import approx_list, column, series_frame


def test_interpolate_hand_case(spark):
    df = series_frame(spark, {"A": [None, 2, None, 6, None]})
    out = interpolate_linear(df, ["country"], "slot", ["load_actual"])
    assert column(out, "load_actual") == [None, 2.0, 4.0, 6.0, 6.0]


def test_forward_fill_hand_case(spark):
    df = series_frame(spark, {"A": [None, 2, None, 6, None]})
    out = forward_fill(df, ["country"], "slot", ["load_actual"])
    assert column(out, "load_actual") == [None, 2.0, 2.0, 6.0, 6.0]


def test_neighbours_cross_blocks(spark):
    vals = [None] * 3 + [5] + [None] * 40 + [9] + [None] * 3
    df = series_frame(spark, {"A": vals, "B": list(range(len(vals)))})
    out = neighbours(df, ["country"], "pos", "load_actual", block_rows=4)
    a = out.where("country = 'A'").orderBy("pos").collect()
    assert a[0]["load_actual__prev_value"] is None and a[0]["load_actual__next_value"] == 5.0
    assert a[20]["load_actual__prev_slot"] == 3 and a[20]["load_actual__next_slot"] == 44
    assert a[-1]["load_actual__prev_value"] == 9.0 and a[-1]["load_actual__next_value"] is None


def test_lags_and_rolling_means_hand_case(spark):
    df = series_frame(spark, {"A": list(range(1, 9))})
    out = lag_features(df, ["country"], "pos", "load_actual", [2], [2])
    assert column(out, "lag_2") == [None, None, 1, 2, 3, 4, 5, 6]
    assert column(out, "rollmean_2") == [None, None, None, None, None, 2, 3, 4]


def test_far_lags_match_direct_shift(spark):
    import random

    rnd = random.Random(3)
    vals = [None if rnd.random() < 0.1 else rnd.random() for _ in range(400)]
    df = series_frame(spark, {"A": vals, "B": vals[::-1]})
    out = lag_features(df, ["country"], "pos", "load_actual", [5, 300, 301], [300], block_rows=64)
    for key, series in (("A", vals), ("B", vals[::-1])):
        for L in (5, 300, 301):
            expect = [None] * L + series[:-L]
            assert approx_list(column(out, f"lag_{L}", key=key), expect)
        got = column(out, "rollmean_300", key=key)
        for t in range(len(series)):
            window = [series[t - 300 - k] for k in (3, 2, 1)] if t - 303 >= 0 else None
            if window is None or any(v is None for v in window):
                assert got[t] is None
            else:
                assert abs(got[t] - sum(window) / 3) < 1e-9


def test_difference(spark):
    df = series_frame(spark, {"A": [1, 4, None, 10]})
    out = difference(df, ["country"], "pos", "load_actual", "diff", block_rows=2)
    assert column(out, "diff") == [None, 3.0, None, None]


def test_gaps_hand_case(spark):
    df = series_frame(spark, {"A": [10, None, None, 16, None, 20, None]})
    gaps = find_gaps(df, ["country"], "pos", "load_actual", "utc_timestamp").orderBy("gap_no").collect()
    got = [(g["gap_start"], g["gap_end"], g["length"], g["is_trailing"]) for g in gaps]
    assert got == [(1, 2, 2, False), (4, 4, 1, False), (6, 6, 1, True)]


def test_all_missing_series_is_one_gap(spark):
    df = series_frame(spark, {"A": [None, None, None]})
    g = find_gaps(df, ["country"], "pos", "load_actual", "utc_timestamp").collect()
    assert len(g) == 1 and g[0]["is_leading"] and g[0]["is_trailing"] and g[0]["length"] == 3


def test_ewm_hand_case(spark):
    df = series_frame(spark, {"A": [1, 2, 4]})
    out = ewm_means(df, ["country"], "pos", "load_actual", {"e": 0.5, "one": 1.0})
    assert approx_list(column(out, "e"), [1.0, 5 / 3, 3.0])
    assert column(out, "one") == [1.0, 2.0, 4.0]


def test_upsample_hourly_to_quarter_hours(spark):
    df = series_frame(spark, {"A": [0, 4]}, step_minutes=60).select("country", "utc_timestamp", "load_actual")
    out = upsample(df, ["country"], "utc_timestamp", ["load_actual"])
    assert column(out, "load_actual", order="utc_timestamp") == [0.0, 1.0, 2.0, 3.0, 4.0]


def test_upsample_row_count_rule(spark):
    vals = [1.0, None, 3.0, 4.0]
    df = series_frame(spark, {"A": vals}, step_minutes=60).select("country", "utc_timestamp", "load_actual")
    df = df.where("load_actual is null or load_actual != 3.0")  # one hour missing as a row
    out = upsample(df, ["country"], "utc_timestamp", ["load_actual"])
    assert out.count() == 4 * len(vals) - 3


def test_downsample_mean(spark):
    df = series_frame(spark, {"A": [1, 2, None, 6, None, None, None, None, 8]})
    out = downsample_mean(df, ["country"], "utc_timestamp", "load_actual", 3600).orderBy("utc_timestamp").collect()
    assert [r["load_actual"] for r in out] == [3.0, None, 8.0]
    assert [r["n_values"] for r in out] == [3, 0, 1]


def test_positions_and_running_total(spark):
    df = series_frame(spark, {"A": [1, 1, 1, 1, 1, 1, 1], "B": [2, 2]}).drop("pos")
    out = positions(df, ["country"], F.col("slot"), 3, out="p")
    assert column(out, "p", order="slot", key="A") == list(range(7))
    tot = running_total(out, ["country"], "p", F.col("load_actual"), "cum", block_rows=2)
    assert column(tot, "cum", order="p", key="A") == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def test_calendar_hand_cases(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 1, 1, 12, 45),), (dt.datetime(2018, 12, 31, 12, 20),)], "utc_timestamp timestamp_ntz"
    )
    rows = add_calendar(df).orderBy("utc_timestamp").collect()
    assert [(r.day_ordinal, r.hour_minute, r.week_of_year, r.year) for r in rows] == [
        (735964, 12.75, 53, 2016),
        (737059, 12.0, 1, 2018),
    ]


def test_day_or_night_and_degree_flags(spark):
    df = spark.createDataFrame([(6, 15.4), (7, 15.5), (19, 15.6), (20, None)], "hour int, t double")
    hdd, cdd = degree_flags("t")
    rows = df.select(day_or_night("hour").alias("dn"), hdd.alias("h"), cdd.alias("c")).collect()
    assert [r.dn for r in rows] == [0, 1, 1, 0]
    assert [(r.h, r.c) for r in rows] == [(1, 0), (0, 0), (0, 1), (0, 0)]


def test_parse_utc_text_offsets(spark):
    df = spark.createDataFrame([("2019-01-01T00:00:00Z",), ("2019-01-01T01:00:00+0100",)], "t string")
    got = {r[0] for r in df.select(parse_utc_text("t")).collect()}
    assert got == {dt.datetime(2019, 1, 1, 0, 0)}


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.38, 2.5]


def test_unpivot_keeps_nulls_and_nan(spark):
    df = spark.createDataFrame([("t1", 1.0, float("nan")), ("t2", None, 2.0)], "ts string, A_x double, B_x double")
    out = unpivot_measures(df, "ts", ["A", "B", "C"], {"x": "_x"})
    assert out.count() == 6
    assert out.where("x is null").count() == 4


def test_trim_to_common_start(spark):
    df = series_frame(spark, {"A": [None, 1, 2, 3], "B": [None, None, 5, None]})
    out = trim_to_common_start(df, ["country"], "utc_timestamp", "load_actual")
    assert sorted(r["pos"] for r in out.collect()) == [2, 2, 3, 3]


def test_label_gap_rows_lengths(spark):
    df = series_frame(spark, {"A": [0, None, None, None, 16, 25]})
    lab = label_gap_rows(df, ["country"], "pos", "load_actual")
    assert column(lab, "gap_length") == [None, 3, 3, 3, None, None]


def test_centred_trend_even_period(spark):
    vals = [float(i) for i in range(12)]
    df = series_frame(spark, {"A": vals})
    out = centred_trend(df, ["country"], "pos", "load_actual", 4, block_rows=3)
    got = column(out, "trend")
    assert got[:2] == [None, None] and got[-2:] == [None, None]
    assert approx_list(got[2:-2], vals[2:-2])


def test_dwt_length_rule(spark):
    df = series_frame(spark, {"A": [float(i % 7) for i in range(101)]})
    lv = dwt_level(df, ["country"], "pos", "load_actual")
    assert lv.count() == (101 + 7) // 2


def test_ewm_matches_brute_force_across_blocks(spark):
    import random

    rnd = random.Random(11)
    vals = [None if rnd.random() < 0.15 else rnd.uniform(0, 100) for _ in range(700)]
    vals[300:340] = [None] * 40
    df = series_frame(spark, {"A": vals})
    out = ewm_means(df, ["country"], "pos", "load_actual", {"e25": 0.25, "e50": 0.5})
    for name, a in (("e25", 0.25), ("e50", 0.5)):
        got = column(out, name)
        for t in range(len(vals)):
            num = den = 0.0
            for i in range(t + 1):
                x = vals[t - i]
                if x is not None:
                    num += (1 - a) ** i * x
                    den += (1 - a) ** i
            want = num / den if den > 0 else None
            if want is None:
                assert got[t] is None
            else:
                assert abs(got[t] - want) <= 1e-9 * max(1.0, abs(want)), (name, t)


def test_dwt_matches_direct_formula(spark):
    import random

    from gridlens.operators.wavelet import DB4_HIGH, DB4_LOW

    rnd = random.Random(5)
    n = 37
    x = [rnd.uniform(-5, 5) for _ in range(n)]
    df = series_frame(spark, {"A": x})
    got = {r["k"]: (r["approx"], r["detail"]) for r in dwt_level(df, ["country"], "pos", "load_actual").collect()}

    def ext(i):
        if i < 0:
            return x[-1 - i]
        if i >= n:
            return x[2 * n - 1 - i]
        return x[i]

    K = (n + 7) // 2
    assert sorted(got) == list(range(K))
    for k in range(K):
        a = sum(DB4_LOW[j] * ext(2 * k + 1 - j) for j in range(8))
        d = sum(DB4_HIGH[j] * ext(2 * k + 1 - j) for j in range(8))
        assert abs(got[k][0] - a) < 1e-9 and abs(got[k][1] - d) < 1e-9


def test_ridge_per_group_penalty_matches_numpy(spark):
    import numpy as np

    from gridlens.operators.models import fit_ridge

    rnd = np.random.default_rng(5)
    rows = []
    for g, lam in (("a", 1e-6), ("b", 0.5)):
        for _ in range(60):
            x1, x2 = rnd.normal(size=2)
            y = 3.0 + 2.0 * x1 - 1.0 * x2 + rnd.normal(scale=0.1)
            rows.append((g, lam, float(x1), float(x2), float(y)))
    rows.append(("a", 1e-6, None, 1.0, 2.0))  # a NULL feature is left out of the fit
    df = spark.createDataFrame(rows, "g string, lam double, x1 double, x2 double, y double")
    got = {r["g"]: r["coef"] for r in fit_ridge(df, ["g"], ["x1", "x2"], "y", l2="lam").collect()}
    for g, lam in (("a", 1e-6), ("b", 0.5)):
        sub = [r for r in rows if r[0] == g and r[2] is not None]
        x = np.array([[1.0, r[2], r[3]] for r in sub])
        y = np.array([r[4] for r in sub])
        a = x.T @ x
        pen = np.diag(lam * np.diag(a))
        pen[0, 0] = 0.0
        want = np.linalg.solve(a + pen, x.T @ y)
        assert approx_list(got[g], want.tolist(), 1e-8)
