"""Neighbours that fill missing wind, the choice of stations per zone, and errors per lead, on small rows."""

import datetime as dt
import math

import numpy as np
import pytest

from windcast.models.selection import select_zone_stations
from windcast.models.skill import forecast_runs, skill_by_lead
from windcast.plans.neighbours import fill_missing_station_wind, nearby_stations
from windcast.schemas import SELECTED_STATIONS
from tests.test_odd_rows import H, T0, forecast_rows

NAN = float("nan")


def coords(spark, rows):
    """Longitudes come first, in the column named ``lat``."""
    return spark.createDataFrame(rows, "stationid string, lat double, long double")


def test_neighbours_equal_all_pairs(spark):
    """Also across the date line and at a pole."""
    draw = np.random.default_rng(5)
    made = [(f"{i:03}", float(a), float(b)) for i, (a, b) in enumerate(zip(draw.uniform(170, 190, 80), draw.uniform(50, 90, 80)))]
    made = [(s, a - 360 if a > 180 else a, b) for s, a, b in made] + [("none", None, 60.0), ("nan", 175.0, NAN)]
    places = coords(spark, made)
    found = {(r[0], r[1]): r[2] for r in nearby_stations(places, places, places, 300.0).collect()}
    expected = {}
    for s, a, b in made[:80]:
        for t, c, d in made[:80]:
            x, y = ([math.cos(math.radians(v)) * math.cos(math.radians(u)), math.cos(math.radians(v)) * math.sin(math.radians(u)), math.sin(math.radians(v))] for u, v in ((a, b), (c, d)))
            km = 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))
            if s != t and km <= 300:
                expected[s, t] = km
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(abs(found[k] - expected[k]) < 0.001 for k in found)


def test_missing_wind_comes_from_the_nearest_station(spark):
    p = 101325.0
    rows = [
        (T0 + H, T0, "A", NAN, p), (T0 + H, T0, "B", 10.0, p), (T0 + H, T0, "C", 11.0, p),
        (T0 + 2 * H, T0 + H, "A", 2.0, p),  # calm, not missing
        (T0 + 2 * H, T0 + H, "C", 11.0, p),
        (T0 + 3 * H, T0 + 2 * H, "far", 9.0, p),
        (T0 + 4 * H, T0 + 2 * H, "B", 9.0, p),  # not a next-hour row
        (T0 + 3 * H, T0 + 2 * H, "A", 9.0, None),  # no pressure
    ]
    rows += [(T0 + 3 * H, T0 + 2 * H - dt.timedelta(minutes=30), "A", 9.0, p)]  # an earlier run doesn't count
    places = coords(spark, [("A", 10.0, 50.0), ("B", 10.5, 50.0), ("C", 9.5, 50.0), ("far", 30.0, 50.0)])
    stations = spark.createDataFrame([("A",), ("lost",)], SELECTED_STATIONS)
    out = {(r[0], r[1]): tuple(r[2:]) for r in fill_missing_station_wind(forecast_rows(spark, rows), stations, places).collect()}
    assert len(out) == 6 and all(out["lost", T0 + i * H] == (None, None, None) for i in (1, 2, 3))
    vw, source, km = out["A", T0 + H]
    assert source == "B" and vw > 0 and km == pytest.approx(35.737, abs=0.001)  # C is as near; the smaller name wins
    assert out["A", T0 + 2 * H] == (0.0, "A", 0.0)
    assert out["A", T0 + 3 * H] == (None, None, None)
    assert fill_missing_station_wind(forecast_rows(spark, []), stations, places).count() == 0


def mse(x, y):
    x = np.column_stack((np.ones(len(y)), x))
    return float(np.mean((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2))


def test_chosen_stations_equal_fits_of_all_candidates(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 7)) * [1, 5, 1, 1, 1, 1, 1] + 40
    x[:, 2] = x[:, 1]  # a copy: the smaller name wins, and the copy adds nothing
    x[:, 5] = 3.1  # never changes
    x[:, 6] = NAN
    y = {"A": 3 * x[:, 1] + 4 * x[:, 3] - 2 * x[:, 0] + draw.normal(size=300), "B": x[:, 4] + 0.3 * draw.normal(size=300)}
    x[::7, 3] = NAN
    rows = [(zone, [None if math.isnan(v) else float(v) for v in row], float(label)) for zone in y for row, label in zip(x, y[zone])]
    names = [f"s{i}" for i in range(7)]
    vectors = spark.createDataFrame(rows, "zone string, features array<double>, label double")
    got = sorted(tuple(r) for r in select_zone_stations(vectors, names).collect())
    x = np.where(np.isnan(x), np.nanmean(np.where(np.isnan(x).all(axis=0), 0, x), axis=0), x)
    expected = []
    for zone in sorted(y):
        chosen, error = [], float(np.var(y[zone]))
        while True:
            tried = [(round(mse(x[:, [*chosen, i]], y[zone]), 9), i) for i in range(5) if i not in chosen]
            least, best = min(tried)
            if error - least <= 0.01 * error:
                break
            chosen, error = [*chosen, best], least
            expected.append((zone, len(chosen), names[best], least))
    assert [g[:3] for g in got] == [e[:3] for e in expected] and len(got) >= 4
    assert [g[3] for g in got] == pytest.approx([e[3] for e in expected], rel=1e-6)
    assert select_zone_stations(vectors.limit(0), names).count() == 0


def test_errors_per_lead_worked_by_hand(spark):
    """Calm stations have wind power 0; so each forecast is the intercept less weight times mean."""
    p = 101325.0
    rows = [(T0 + i * H, T0, s, 1.0, p) for i in (0, 1, 2) for s in ("A", "B")] + [(T0 + H, T0, "A", 1.0, p), (T0 + 3 * H, T0, "A", 1.0, p)]
    stations = spark.createDataFrame([("A",), ("B",)], SELECTED_STATIONS)
    weights = spark.createDataFrame([("AMP", "A_vw", 2.0, 3.0), ("AMP", "B_vw", 1.0, -1.0), ("TBW", "A_vw", 2.0, None)], "zone string, feature string, mean double, weight double")
    predicted = forecast_runs(forecast_rows(spark, rows), stations, weights, {"AMP": (10.0, 6.0), "TBW": (7.0, 8.0)})
    values = {(r["zone"], r["lead"]): (r["timestamp"], r["forecast"]) for r in predicted.collect()}
    assert values == {("AMP", 1): (T0, 5.0), ("AMP", 2): (T0 + H, 5.0), ("AMP", 3): (T0 + 2 * H, 4.0), **{("TBW", i): (T0 + (i - 1) * H, 7.0) for i in (1, 2, 3)}}
    market = "datetime timestamp_ntz, mapcode string, value double"
    actual = spark.createDataFrame([(T0, "DE_Amprion", 7.0), (T0 + H, "DE_Amprion", None), (T0 + 2 * H, "DE_Amprion", 1.0), (T0, "DE_TransnetBW", 5.0)], market)
    published = spark.createDataFrame([(T0, "DE_Amprion", 7.5), (T0 + H, "DE_Amprion", 1.0), (T0, "DE_TransnetBW", 5.0)], market)
    out = sorted(tuple(r) for r in skill_by_lead(predicted, actual, published).collect())
    assert out == [("AMP", 1, 1, 2.0, 0.5, 1.0), ("TBW", 1, 1, 2.0, 0.0, 3.0)]
