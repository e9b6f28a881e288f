"""Estimates and models checked against exact values, brute force or their laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from strata.operators import models
from strata.plans import series_reports as r
from strata.plans.landing import Landing
from strata.sources.raw import year_table


def _brute_isotonic(v):
    """r_i = max over j <= i of min over k >= i of mean(v[j..k]), the closed form of the fit."""
    n = len(v)
    return [max(min(np.mean(v[j : k + 1]) for k in range(i, n)) for j in range(0, i + 1)) for i in range(n)]


def test_isotonic_fit_matches_closed_form():
    rng = np.random.default_rng(3)
    for _ in range(30):
        v = rng.integers(-5, 20, size=rng.integers(1, 12)).astype(float)
        assert np.allclose(models.isotonic_fit(v), _brute_isotonic(v))


def test_monotone_repair_never_decreases(spark, data_dir):
    out = r.monotone_repair(spark, f"{data_dir}/sf0.001").toPandas()
    stage_obs = r.series_increments(spark, f"{data_dir}/sf0.001").count()
    assert len(out) == stage_obs
    for _, g in out.groupby(["country_region", "province_state"], dropna=False):
        g = g.sort_values("report_date")
        assert (np.diff(g["repaired"].to_numpy()) >= -1e-9).all()
        if (np.diff(g["cumulative"].to_numpy()) >= 0).all():
            assert np.allclose(g["repaired"], g["cumulative"])


def test_approx_series_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {x.country_region: x.n_series_estimate for x in r.approx_series_by_country(spark, folder).collect()}
    exact = {
        x.country_region: x.n
        for x in r.latest_snapshot(spark, folder).groupBy("country_region").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    q = {x.country_region: x for x in r.approx_daily_count_quantiles(spark, folder).collect()}
    daily = r.daily_new_by_country(spark, folder).toPandas()
    for country, g in daily.groupby("country_region"):
        vals = np.sort(g["new_count"].to_numpy())
        n = len(vals)
        row = q[country]
        assert row.n == n
        for p, got in ((0.5, row.p50), (0.9, row.p90)):
            ranks = np.nonzero(vals == got)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_heavy_hitters_exact_shares(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    snap = r.latest_snapshot(spark, folder).toPandas()
    total = snap["cumulative"].sum()
    snap["share"] = snap["cumulative"] / total
    want = {(a, b) for a, b, s in snap[["country_region", "province_state", "share"]].itertuples(index=False) if s >= 0.001}
    got = r.heavy_hitter_series(spark, folder).toPandas()
    keys = {(a, None if b is None or (isinstance(b, float) and math.isnan(b)) else b) for a, b in got[["country_region", "province_state"]].itertuples(index=False)}
    want = {(a, None if b is None or (isinstance(b, float) and math.isnan(b)) else b) for a, b in want}
    assert keys == want


def test_sample_series_per_country(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    snap = r.latest_snapshot(spark, folder).toPandas()
    sample = r.sample_series_per_country(spark, folder).toPandas()
    sizes = snap.groupby("country_region").size()
    got = sample.groupby("country_region").size()
    assert (got == sizes.clip(upper=5)).all()
    merged = sample.merge(snap, on=["country_region", "province_state", "last_date", "cumulative"], how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert not sample.duplicated(["country_region", "province_state"]).any()


def test_growth_rate_fit_matches_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    fit = r.growth_rate_fit(spark, folder).toPandas()
    days = r.rolling_7day_by_country(spark, folder).toPandas()
    days = days[days["new_count"] >= 0]
    days["year"] = days["report_date"].map(lambda d: d.year)
    days["month"] = days["report_date"].map(lambda d: d.month)
    for (c, y, m), g in list(days.groupby(["country_region", "year", "month"]))[:200]:
        row = fit[(fit.country_region == c) & (fit.year == y) & (fit.month == m)].iloc[0]
        assert row.n_days == len(g)
        x = g["report_date"].map(lambda d: d.day).to_numpy(float)
        yv = np.log1p(g["new_count"].to_numpy(float))
        if len(g) >= 2:
            assert abs(np.polyfit(x, yv, 1)[0] - row.slope) < 1e-9
        else:
            assert row.slope is None or math.isnan(row.slope)


def test_forecast_shape(spark, data_dir):
    out = r.forecast_country_new_counts(spark, f"{data_dir}/sf0.001").toPandas()
    assert (out["forecast"] >= 0).all()
    assert (out.groupby("country_region")["days_ahead"].apply(sorted).map(lambda s: s == list(range(1, 15)))).all()


def test_backtest_equals_forecasts_from_shorter_histories(spark, data_dir):
    land = Landing(spark, f"{data_dir}/sf0.001")
    days = land.country_days.checkpoint()
    got = models.backtest_forecast(days, land.span).toPandas()
    assert got["cutoff"].nunique() == 37 and (got.groupby(["country_region", "cutoff"]).size() == 14).all()
    for cutoff in ("2020-02-01", "2020-05-01", "2022-11-01"):
        alone = models.forecast_country_new_counts(days.where(f"report_date < '{cutoff}'")).toPandas()
        both = got[got["cutoff"].astype(str) == cutoff].merge(alone, on=["country_region", "report_date"], how="outer")
        assert len(both) == len(alone) > 0
        assert np.allclose(both["forecast_x"], both["forecast_y"], rtol=1e-4, atol=1e-4)
    actual = days.toPandas().merge(got, on=["country_region", "report_date"])
    assert len(actual) == len(got) and (actual["actual"] == actual["new_count"]).all()


def test_waves_are_found_where_they_were_planted(spark):
    # Made-up countries: two waves with weekly gaps, a flat one, one too small, and one that only grows.
    day = lambda i: dt.date(2021, 1, 1) + dt.timedelta(days=i)
    curve = lambda i: 900 * np.exp(-(((i - 60) / 15) ** 2)) + 400 * np.exp(-(((i - 200) / 20) ** 2))
    counts = {
        "Two": [0 if i % 7 == 6 else int(curve(i) * (2 if i % 7 == 0 else 1)) for i in range(300)],
        "Flat": [50] * 300, "Small": [i % 2 for i in range(300)], "Grows": list(range(300)), "One day": [5],
    }
    rows = [(c, day(i), n) for c, values in counts.items() for i, n in enumerate(values)]
    got = models.epidemic_waves(spark.createDataFrame(rows, "country_region string, report_date date, new_count bigint")).toPandas()
    assert got.groupby("country_region").size().to_dict() == {"Two": 2, "Grows": 1}
    two = got[got["country_region"] == "Two"].sort_values("wave")
    assert [abs((d - day(at)).days) <= 7 for d, at in zip(two["peak_date"], (60, 200))] == [True, True]
    assert two["new_count"].sum() == sum(counts["Two"]) and two["start_date"].iloc[1] == two["end_date"].iloc[0] + dt.timedelta(days=1)


def test_clusters_cover_every_series(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = r.cluster_series_trajectories(spark, folder).toPandas()
    assert len(out) == r.latest_snapshot(spark, folder).count()
    assert out["cluster"].between(0, 5).all() and (out["distance"] >= 0).all()


def test_anomalies_include_every_revision(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    flagged = r.anomalous_reports(spark, folder)
    revisions = r.downward_revisions(spark, folder)
    assert flagged.where("reason = 'revision'").count() == revisions.count()


def test_anomalies_are_found_without_sorting_long_rows(spark):
    # Made-up totals of one series: a first count below 0, a steady rise, then a jump on the tenth day and a steady rise again.
    totals = [-1, 1, 3, 5, 7, 9, 11, 13, 15, 40, 42, 44]
    names = ["province_state", "country_region", "lat", "lon", *[f"d_2021_01_{n:02d}" for n in range(1, 13)]]
    frame = spark.createDataFrame([(None, "Aland", None, None, *map(str, totals))], ", ".join(f"{n} string" for n in names))
    found = models.anomalous_reports(Landing.of_tables(spark, [year_table("raw_2021", frame)]).histories)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan, plan
    got = [(r.report_date.day, r.previous_cumulative, r.cumulative, r.increment, r.recent_mean, r.reason) for r in found.collect()]
    assert sorted(got) == [(1, None, -1, -1, None, "revision"), (10, 15, 40, 25, 15 / 9, "spike")]


def test_reproduction_number_is_ratio_of_weekly_sums(spark, data_dir):
    out = r.reproduction_number(spark, f"{data_dir}/sf0.001").where("r_estimate IS NOT NULL").limit(50).collect()
    assert out
    for row in out:
        assert abs(row.r_estimate - row.sum_7d / row.sum_7d_prev) < 1e-12


def test_anomalies_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    inc = r.series_increments(spark, folder).toPandas()
    want = set()
    for _, g in inc.groupby(["country_region", "province_state"], dropna=False):
        g = g.sort_values("report_date")
        vals = g["increment"].to_numpy()
        for i, row in enumerate(g.itertuples(index=False)):
            prev = vals[max(0, i - 14) : i]
            reason = None
            if row.increment < 0:
                reason = "revision"
            elif len(prev) >= 7:
                if row.increment > prev.mean() + 6.0 * max(prev.std(), 1.0):
                    reason = "spike"
            if reason:
                want.add((row.country_region, row.province_state if isinstance(row.province_state, str) else None, row.report_date, reason))
    got = {
        (x.country_region, x.province_state, x.report_date, x.reason) for x in r.anomalous_reports(spark, folder).collect()
    }
    assert got == want


def test_clusters_assign_points_to_nearest_centre(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    land = Landing(spark, folder)
    feats = models.trajectory_features(land.stage, list(land.span.months)).toPandas()
    out = r.cluster_series_trajectories(spark, folder).toPandas()
    key = ["country_region", "province_state"]
    merged = feats.merge(out, on=key, how="inner")
    assert len(merged) == len(out) == len(feats)
    x = np.stack(merged["features"].map(lambda v: v.toArray()).to_numpy())
    labels = merged["cluster"].to_numpy()
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    nearest = np.array([min(centres, key=lambda c: np.sum((p - centres[c]) ** 2)) for p in x])
    assert (nearest == labels).mean() >= 0.95
